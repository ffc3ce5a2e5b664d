"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.session import ensure_checkpoint_dir, work_dir


#: Folders that ``written`` has made within the innermost call of ``settled``.
_made: ContextVar[list[str]] = ContextVar("made")


def written(rows: DataFrame, name: str, options: dict[str, object] | None = None) -> DataFrame:
    """Writes rows as Parquet under the shared checkpoint folder and reads them back.

    This cuts the lineage and lets several later steps read the result. It survives lost
    executors. The files stay for as long as the checkpoint folder is kept.
    """
    folder = work_dir(rows.sparkSession, name)
    path = f"{folder}/rows"
    _made.get([]).append(folder)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settled(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Writes the rows that ``make`` returns, and removes the tables that it has written on the way."""
    outer = _made.set([])
    try:
        result = written(make(), name)
        *passing, _ = _made.get()
    finally:
        _made.reset(outer)
    for folder in passing:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def whole_row(rows: DataFrame) -> Column:
    """All columns as one struct, so that none can clash with those that later steps add."""
    return F.struct(*(F.col("`" + c.replace("`", "``") + "`") for c in rows.columns)).alias("row")


def packed(rows: DataFrame) -> DataFrame:
    """Checkpoints every row as a struct ``row`` beside a number of its own in ``key``.

    The key stays the same however often the rows are read. ``select("row.*")`` brings the columns back. Spark
    can remove the files when nothing refers to them any more (spark.cleaner.referenceTracking.cleanCheckpoints).
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.select(F.monotonically_increasing_id().alias("key"), whole_row(rows)).checkpoint()
