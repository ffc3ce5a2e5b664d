"""Source profiling and data-sufficiency checks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Whole rows that one task compares, about. Its memory follows from this, not from the size of the table.
ROWS_PER_TASK = 500_000


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the distinct rows of each batch with their number of copies."""
    for batch in batches:
        names = batch.schema.names
        counted = pa.Table.from_batches([batch]).group_by(names).aggregate([([], "count_all")])
        yield from counted.select([*names, "count_all"]).rename_columns([*names, "_copies"]).to_batches()


def row_copies(df: DataFrame) -> DataFrame:
    """Every distinct row with its number of copies in ``_copies``.

    Copies are combined batch by batch before the shuffle, so a row repeated very often does not burden one task, and
    no task has to keep all the distinct rows of its share of a large file.
    """
    tasks = max(1, -(-df.count() // ROWS_PER_TASK))
    schema = T.StructType([*df.schema.fields, T.StructField("_copies", T.LongType())])
    combined = df.mapInArrow(_combined, schema).repartition(tasks, *df.columns)
    return combined.groupBy(*df.columns).agg(F.sum("_copies").alias("_copies"))


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Row count, nulls, distinct non-null values and repeated rows for every column of a table, 0 if it has no rows.

    Values are unpivoted to (column, value) pairs and reduced to distinct pairs
    with map-side combining; whole-row repeats come from :func:`row_copies`. No
    column or key is gathered in one task.
    """
    cols = df.columns
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    )
    whole = (
        row_copies(df)
        .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"))
        .withColumn("table_name", F.lit(table_name))
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return (
        df.sparkSession.createDataFrame([(table_name, c) for c in cols], "table_name string, column_name string")
        .join(per_column, "column_name", "left")
        .join(whole, "table_name", "inner")
        .select("table_name", "column_name", *counts, "repeated_rows")
    )


def source_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        prof = column_profile(name.lower(), df)
        out = prof if out is None else out.unionByName(prof)
    return out


def training_sufficiency(training: DataFrame, match_history: DataFrame, positions: DataFrame) -> DataFrame:
    """Which learning paths have enough rows: selection, plan model, position model."""
    known = positions.select(F.col("position_name").alias("_pn")).where("_pn IS NOT NULL").distinct()
    t = (
        training.join(known, F.col("position") == F.col("_pn"), "left")
        .agg(
            F.count(F.lit(1)).alias("training_rows"),
            F.count_if(F.col("selected") == 1).alias("positive_rows"),
            F.count_if(F.col("selected") == 0).alias("negative_rows"),
            F.count("_pn").alias("valid_position_rows"),
        )
        .withColumn("_k", F.lit(1))
    )
    h = match_history.agg(F.count(F.lit(1)).alias("history_rows")).withColumn("_k", F.lit(1))
    return t.join(h, "_k", "inner").select(
        F.col("training_rows").cast("bigint"),
        F.col("positive_rows").cast("bigint"),
        F.col("negative_rows").cast("bigint"),
        F.col("valid_position_rows").cast("bigint"),
        F.col("history_rows").cast("bigint"),
        ((F.col("training_rows") >= 10) & (F.col("positive_rows") >= 2) & (F.col("negative_rows") >= 2)).alias(
            "selection_ok"
        ),
        (F.col("history_rows") >= 10).alias("plan_model_ok"),
        (F.col("valid_position_rows") >= 10).alias("position_model_ok"),
    )


TRAINING_SUFFICIENCY_SQL = """
WITH t AS (
  SELECT count(*) AS training_rows, count(*) FILTER (WHERE selected = 1) AS positive_rows,
         count(*) FILTER (WHERE selected = 0) AS negative_rows,
         count(*) FILTER (WHERE position IN (SELECT position_name FROM positions)) AS valid_position_rows
  FROM training),
h AS (SELECT count(*) AS history_rows FROM match_history)
SELECT training_rows, positive_rows, negative_rows, valid_position_rows, history_rows,
       training_rows >= 10 AND positive_rows >= 2 AND negative_rows >= 2 AS selection_ok,
       history_rows >= 10 AS plan_model_ok, valid_position_rows >= 10 AS position_model_ok
FROM t, h
"""


def source_quality_sql(tables: dict[str, list[str]]) -> str:
    """Reference SQL of :func:`source_quality_profile` for tables given as name -> columns."""
    parts = []
    for table, cols in tables.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f"(count(*) - count({c}))::BIGINT AS null_count, count(DISTINCT {c}::VARCHAR)::BIGINT AS distinct_count, "
                f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT AS repeated_rows "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts) + "\n"
