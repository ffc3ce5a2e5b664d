"""Exact ranks within groups that may be very large.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside
one task. :func:`distributed_rank` instead range-partitions the rows by
(group, order) -- Spark samples the sort keys, so one huge group is split
across many tasks -- numbers rows inside each partition, and shifts the
numbers by the group's row counts in earlier partitions.
:func:`distributed_running_sums` adds columns up in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamsheet.session import ensure_checkpoint_dir


def distributed_rank(df: DataFrame, groups: list[str], order: list[Column], out: str = "rank") -> DataFrame:
    """Add ``out``: 1, 2, ... within each group in ``order`` (ties in any order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + order
    # The partition id must be fixed before it is used twice below, hence the checkpoint.
    tagged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = tagged.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = tagged.withColumn("_rn", F.row_number().over(Window.partitionBy(*groups, "_pid").orderBy(*order)))
    return (
        local.join(offsets, [*groups, "_pid"], "inner")
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_pid", "_rn", "_off")
    )


def distributed_running_sums(df: DataFrame, groups: list[str], order: str, columns: list[str]) -> DataFrame:
    """Replaces each column by its sum over the group's rows up to this one. ``order`` must differ within a group."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tagged = df.repartitionByRange(n, *groups, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = tagged.groupBy(*groups, "_pid").agg(*(F.sum(c).alias(c) for c in columns))
    offsets = parts.select(*groups, "_pid", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in columns))
    within = Window.partitionBy(*groups, "_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumns({c: F.sum(c).over(within) for c in columns}).join(offsets, [*groups, "_pid"])
    return local.withColumns({c: F.col(c) + F.col(f"_off_{c}") for c in columns}).select(*df.columns)
