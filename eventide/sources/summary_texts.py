"""Reading window summaries back from their text forms.

Two forms are read: messages, ``{"deviceId" : 1, "temperatureList" : List(20.5, 21.0), ...}``
with six named fields in any order, and lines,
``SensorAggregatedResult(1,2,List(20.5, 21.0),List(40.0, 41.0))``, which hold no means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.windows import fold_mean

NUMBER = r"[-+.0-9EInfityNa]+"
NUMBERS = r"List\(([-+.0-9EInfityNa, ]+)\)"
FIELD = rf'"\w+"\s*:\s*(?:{NUMBER}|{NUMBERS})'
MESSAGE = rf"^\s*\{{\s*{FIELD}(?:\s*,\s*{FIELD}){{5}}\s*\}}\s*$"
LINE = rf"^SensorAggregatedResult\(({NUMBER}),({NUMBER}),{NUMBERS},{NUMBERS}\)$"


def _doubles(text: Column) -> Column:
    return F.transform(F.split(text, ", *"), lambda x: x.try_cast("double"))


def _named(name: str, value: str) -> Column:
    return F.regexp_extract("text", rf'"{name}"\s*:\s*{value}', 1)


def parse_summaries(texts: DataFrame) -> DataFrame:
    """Typed values of each text, with ``readable``: false when it is cut off or has another form.

    ``texts`` needs source ('message' or 'line') and text. Numbers are those the
    text spells; a line's means are its lists' sums from the head over the count.
    """
    message = F.col("source") == "message"
    form = F.when(message, F.col("text").rlike(MESSAGE)).otherwise(F.col("text").rlike(LINE))

    def part(name: str, value: str, place: int) -> Column:
        return F.when(message, _named(name, value)).otherwise(F.regexp_extract("text", LINE, place))

    values = texts.withColumn("_form", form).select(
        "source", "text", "_form",
        part("deviceId", f"({NUMBER})", 1).try_cast("bigint").alias("deviceId"),
        part("count", f"({NUMBER})", 2).try_cast("bigint").alias("count"),
        _doubles(part("temperatureList", NUMBERS, 3)).alias("temperatureList"),
        _doubles(part("humidityList", NUMBERS, 4)).alias("humidityList"),
        _named("avgTemperatures", f"({NUMBER})").try_cast("double").alias("_t"),
        _named("avgHumidity", f"({NUMBER})").try_cast("double").alias("_h"),
    )
    divisor = F.nullif(F.col("count"), F.lit(0))
    means = values.withColumns({
        "avgTemperatures": F.when(message, F.col("_t")).otherwise(fold_mean(F.col("temperatureList"), divisor)),
        "avgHumidity": F.when(message, F.col("_h")).otherwise(fold_mean(F.col("humidityList"), divisor)),
    })
    whole = F.col("_form") & F.col("deviceId").isNotNull() & F.col("count").isNotNull()
    for name in ("temperatureList", "humidityList"):
        whole = whole & ~F.exists(name, lambda x: x.isNull())
    whole = whole & F.col("avgTemperatures").isNotNull() & F.col("avgHumidity").isNotNull()
    return means.withColumn("readable", F.coalesce(whole, F.lit(False))).drop("_form", "_t", "_h")
