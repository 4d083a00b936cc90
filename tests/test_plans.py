"""Physical-plan checks: the batch jobs stay in the JVM, shuffle once per grouping and prune columns."""

import io
import os
import re
from contextlib import redirect_stdout

from eventide.plans import event_time, validation, word_count

SMALL = "sf0.001"


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], SMALL)


def test_window_summary_has_one_keyed_exchange_and_no_python(spark):
    plan = formatted_plan(event_time.window_summary_10s(spark, tables()))
    assert not re.search(r"Python|ArrowEval|FlatMapGroupsInPandas", plan)
    keyed = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(keyed) == 1
    assert "deviceId" in keyed[0] and "window_start" in keyed[0]


def test_decoding_reads_only_needed_columns(spark):
    plan = formatted_plan(validation.readings_timestamped(spark, tables()))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("key:" not in s and "topic:" not in s and "timestampType" not in s for s in schemas)


def test_word_totals_aggregate_partially_before_exchange(spark):
    plan = formatted_plan(word_count.word_totals(spark, tables()))
    assert re.search(r"HashAggregate.*\n.*Exchange.*\n.*HashAggregate", plan.split("\n\n")[0])
