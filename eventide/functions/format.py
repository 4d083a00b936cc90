"""Output formats of window summaries and word counts.

Doubles are written the JVM way, which is the shortest decimal that reads back
exactly, with '.0' on whole numbers and E notation at or above 1e7 and below
1e-3 (20.0, 1.0E7, 1.0E-4, -273.15): Spark's cast of a DOUBLE to STRING.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field order of a summary message, with the names consumers expect
# (plural avgTemperatures, singular avgHumidity).
MESSAGE_FIELDS = (
    "deviceId",
    "count",
    "temperatureList",
    "avgTemperatures",
    "humidityList",
    "avgHumidity",
)

# Class name used in the text form of a summary.
SUMMARY_RECORD_NAME = "SensorAggregatedResult"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def double_text(x: Column | str) -> Column:
    """A double in the JVM's text form."""
    return _c(x).cast("string")


def list_text(values: Column | str) -> Column:
    """'List(' + elements joined by ', ' + ')'."""
    joined = F.array_join(F.transform(_c(values), lambda v: v.cast("string")), ", ")
    return F.concat(F.lit("List("), joined, F.lit(")"))


def summary_json_message(
    device_id: Column | str = "deviceId",
    count: Column | str = "count",
    temperatures: Column | str = "temperatureList",
    avg_temperature: Column | str = "avgTemperatures",
    humidities: Column | str = "humidityList",
    avg_humidity: Column | str = "avgHumidity",
) -> Column:
    """One line of valid JSON with the six message fields, in order."""
    cols = (device_id, count, temperatures, avg_temperature, humidities, avg_humidity)
    return F.to_json(F.struct(*[_c(c).alias(n) for c, n in zip(cols, MESSAGE_FIELDS)]))


def summary_legacy_message(
    device_id: Column | str = "deviceId",
    count: Column | str = "count",
    temperatures: Column | str = "temperatureList",
    avg_temperature: Column | str = "avgTemperatures",
    humidities: Column | str = "humidityList",
    avg_humidity: Column | str = "avgHumidity",
) -> Column:
    """The original message form: '"name" : value' pairs with lists as List(...), not JSON."""
    rendered = [
        _c(device_id).cast("string"),
        _c(count).cast("string"),
        list_text(temperatures),
        double_text(avg_temperature),
        list_text(humidities),
        double_text(avg_humidity),
    ]
    parts = []
    for i, (name, text) in enumerate(zip(MESSAGE_FIELDS, rendered)):
        parts.append(F.lit(("" if i == 0 else ", ") + f'"{name}" : '))
        parts.append(text)
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def summary_text_line(
    device_id: Column | str = "deviceId",
    count: Column | str = "count",
    temperatures: Column | str = "temperatureList",
    humidities: Column | str = "humidityList",
) -> Column:
    """Text form of a summary: SensorAggregatedResult(id,count,List(...),List(...))."""
    return F.concat(
        F.lit(SUMMARY_RECORD_NAME + "("),
        _c(device_id).cast("string"),
        F.lit(","),
        _c(count).cast("string"),
        F.lit(","),
        list_text(temperatures),
        F.lit(","),
        list_text(humidities),
        F.lit(")"),
    )


def word_count_line(word: Column | str = "word", count: Column | str = "count") -> Column:
    """Text form of a word count pair: '(' + word + ',' + count + ')', the word raw."""
    return F.concat(F.lit("("), _c(word), F.lit(","), _c(count).cast("string"), F.lit(")"))
