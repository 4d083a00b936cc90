"""Whole jobs: what reaches each sink, and the sensor streams against their batch form."""

import os
import subprocess
import sys
from collections import Counter
from dataclasses import replace

import pytest

from eventide import session
from eventide.plans import event_time, file_job, streams, topic_job, validation
from eventide.plans.common import SENSOR_TOPIC, records
from eventide.sinks.files import read_hourly_text
from eventide.sources.topic import kafka_options
from eventide.streaming import sensor_windows
from eventide.streaming.state import StepLog
from tests import brute
from tests.conftest import data_root, load_records
from tests.test_against_brute_force import rows_of


def counted(df):
    return Counter(map(repr, df.collect()))


def test_topic_job_feeds_all_sinks(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    got = topic_job.run_topic_job(records(spark, tables, SENSOR_TOPIC), out, "warm-rooms").collect()
    _, emitted, _ = brute.topic_job(load_records(tables, "sensor_records"))
    assert Counter(r.line for r in got) == Counter(brute.summary_line(d, s) for (d, _), s in emitted.items())
    written = spark.read.parquet(f"{out}/topic").collect()
    assert Counter((r.key, bytes(r.value).decode(), r.topic) for r in written) == Counter(
        (None, r.message, "warm-rooms") for r in got)
    assert counted(spark.read.parquet(f"{out}/rejects")) == counted(validation.readings_rejected(spark, tables))


def test_file_job_writes_lines_and_rejects(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    got = file_job.run_file_job(records(spark, tables, "gateway_records"), out)
    assert counted(read_hourly_text(spark, f"{out}/lines").select("line")) == counted(got.select("line"))
    assert counted(spark.read.parquet(f"{out}/rejects")) == counted(
        validation.readings_rejected_untimestamped(spark, tables))


def test_exactly_once_counts_each_record_once(spark, tables):
    once = {(r["partition"], r["offset"]): r for r in load_records(tables, "sensor_records")}
    _, emitted, _ = brute.topic_job(list(once.values()))
    got = {(r[0], r[1]): r[4] for r in rows_of(topic_job.sensor_windows_exactly_once(spark, tables))}
    assert got == {k: s["temperatureList"] for k, s in emitted.items()}


def test_window_functions(spark, tables):
    rows = brute.readings(load_records(tables, "sensor_records"))
    for r in rows:
        r["event_ms"] = r["timestamp"]
    want = {k: (max(s["temperatureList"]) - min(s["temperatureList"]), s["humidityList"][0] - s["humidityList"][-1])
            for k, s in brute.summaries(rows, 10_000).items()}
    assert {(r[0], r[1]): r[3:5] for r in rows_of(event_time.window_function_custom(spark, tables))} == want


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_streams_equal_batch_jobs(spark, small, tmp_path):
    job = replace(sensor_windows.TOPIC_JOB, functions=event_time.SAMPLE_FUNCTIONS)
    run = streams.run_sensor_stream(spark, f"{small}/sensor_records.parquet", job, str(tmp_path / "run"))
    batch = topic_job.sensor_windows_topic_to_topic(spark, small)
    assert counted(streams.topic_stream_summaries(spark, run)) == counted(batch)
    marked = event_time.topic_job_marked(records(spark, small, SENSOR_TOPIC)).where("not late")
    functions = sensor_windows.windows.apply_window_function(marked, event_time.SAMPLE_FUNCTIONS)
    closed = functions.join(batch.select("deviceId", "window_start"), ["deviceId", "window_start"], "left_semi")
    assert counted(sensor_windows.read_output(spark, run, "functions").drop("step")) == counted(closed)
    assert counted(sensor_windows.read_output(spark, run, "rejects").drop("step")) == counted(
        validation.readings_rejected(spark, small))
    assert counted(streams.sensor_windows_file_stream(spark, small).select("line")) == counted(
        file_job.sensor_windows_to_files(spark, small).select("line"))


def test_steps_keep_one_state_and_show_once(spark, tmp_path):
    def step(log, number, finish=True):
        seen = [r.n for r in log.state(spark, "seen", number - 1, "n bigint").collect()]
        log.save_state(spark.createDataFrame([(n,) for n in [*seen, number]], "n bigint"), "seen", number)
        log.add(spark.createDataFrame([(number,)], "n bigint"), "out", number)
        if finish:
            log.finish(spark, number)

    first = StepLog(str(tmp_path))
    for number in range(4):
        step(first, number)
    step(first, 4, finish=False)  # stopped half-way
    second = StepLog(str(tmp_path))
    assert second.finished(spark, 3) and not second.finished(spark, 4)
    for number in range(4, 7):
        step(second, number)
    out = sensor_windows.read_output(spark, str(tmp_path), "out")
    assert sorted(r.n for r in out.collect()) == list(range(7))
    assert sorted(r.n for r in StepLog(str(tmp_path)).state(spark, "seen", 6, "n bigint").collect()) == list(range(7))
    versions = [f for f in tmp_path.glob("state/seen/*/a-*")]
    assert len(versions) == 3  # the newest, and what the stopped run left: its last one and its half step


def test_lines_are_printed_whole_on_workers():
    script = (
        "from pyspark.sql import SparkSession\n"
        "from eventide.sinks.console import print_lines\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "print_lines(spark.createDataFrame([('é' * 3000,), ('(a,2)',), (None,)], 'line string'))\n"
    )
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, timeout=120,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    printed = (done.stdout + done.stderr).decode().splitlines()
    assert done.returncode == 0 and "é" * 3000 in printed and "(a,2)" in printed


def test_staged_tables_can_be_dropped(spark):
    session.drop_staged(spark)
    staged = session.stage(spark.range(3), "numbers")
    folder = staged.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert staged.count() == 3 and os.path.isdir(folder)
    session.drop_staged(spark)
    assert not os.path.exists(folder) and os.path.isdir(os.path.dirname(folder))


def test_kafka_options():
    options = kafka_options("b:9092", "in", "group", {"max.poll.records": 5})
    assert options == {"kafka.bootstrap.servers": "b:9092", "subscribe": "in", "startingOffsets": "latest",
                       "failOnDataLoss": "true", "kafka.group.id": "group", "kafka.max.poll.records": "5"}
    with pytest.raises(ValueError):
        kafka_options("b:9092", "")
