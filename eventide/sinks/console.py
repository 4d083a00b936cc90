"""Printing result lines, whole and never truncated."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame


def _print_batches(batches):
    for batch in batches:
        lines = [line for line in batch.column(0).to_pylist() if line is not None]
        sys.stdout.buffer.write("".join(f"{line}\n" for line in lines).encode("utf-8"))
    sys.stdout.flush()
    yield from ()


def print_lines(df: DataFrame, column: str = "line") -> None:
    """Print every value of ``column`` on the workers, one line each; it ends up in the executors' logs."""
    lines = df.select(column)
    lines.mapInArrow(_print_batches, lines.schema).write.format("noop").mode("overwrite").save()
