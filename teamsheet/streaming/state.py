"""Sizing the state of streaming queries.

A stateful query's partition count is taken from ``spark.sql.shuffle.partitions``
when it first starts and is then fixed by its checkpoint; adaptive execution
does not resize streams. :func:`state_partitions` applies a chosen count only
while a query starts and restores the session's own value right after.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per task slot of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n or default_state_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(key, old)
