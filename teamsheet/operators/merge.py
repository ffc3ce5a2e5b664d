"""Upserting new appearance batches into a stored per-player statistics table.

The store keeps additive sums and counts per player (means cannot be merged,
sums can). A merge aggregates only the new batch, looks up the stored rows of
the players it touches, and appends their new totals to an upsert log under
the next sequence number; the current table is the latest row per player.
Each batch is fingerprinted, and a batch already applied is skipped, so
re-running a merge leaves the table unchanged. Rows count only once their
sequence number is recorded as applied: a merge that stopped between the two
writes is simply run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.operators.appearance_stats import player_appearance_sums, stats_from_sums
from teamsheet.streaming.sinks import current_rows, write_batch

SUM_COLUMNS = [
    "rows",
    "goals_sum",
    "goals_n",
    "assists_sum",
    "assists_n",
    "minutes_sum",
    "minutes_n",
    "yellow_sum",
    "red_sum",
]


def batch_fingerprint(batch: DataFrame) -> str:
    """An order-independent fingerprint of a batch: row count and sums of row hashes."""
    h = F.xxhash64(*[F.col(c) for c in batch.columns])
    row = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h.cast("decimal(38,0)")).alias("s"),
        F.sum((h % F.lit(1000003)).cast("bigint")).alias("m"),
    ).first()
    return f"{row['n']}:{row['s']}:{row['m']}"


def _applied(spark: SparkSession, store_dir: str) -> list[tuple[int, str]]:
    try:
        rows = spark.read.parquet(f"{store_dir}/_applied").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r["seq"], r["fingerprint"]) for r in rows)


def _record(spark: SparkSession, store_dir: str, seq: int, fingerprint: str) -> None:
    spark.createDataFrame([(seq, fingerprint)], "seq bigint, fingerprint string").write.mode("overwrite").parquet(
        f"{store_dir}/_applied/seq={seq}"
    )


def create_store(spark: SparkSession, appearances: DataFrame, store_dir: str) -> None:
    """Write the stored table from an initial set of appearance rows (sequence 0)."""
    write_batch(player_appearance_sums(appearances), 0, f"{store_dir}/log")
    _record(spark, store_dir, 0, batch_fingerprint(appearances))


def merge_batch(spark: SparkSession, batch: DataFrame, store_dir: str) -> bool:
    """Upsert a batch of appearance rows; returns False when the batch was already applied."""
    fingerprint = batch_fingerprint(batch)
    applied = _applied(spark, store_dir)
    if any(fp == fingerprint for _, fp in applied):
        return False
    seq = (applied[-1][0] + 1) if applied else 1
    new = player_appearance_sums(batch)
    old = current_rows(spark, f"{store_dir}/log", ["player_name"], [s for s, _ in applied]).join(
        new.select("player_name"), "player_name", "left_semi"
    )
    merged = new.alias("n").join(old.alias("o"), "player_name", "left").select(
        "player_name",
        *[
            (F.coalesce(F.col(f"n.{c}"), F.lit(0)) + F.coalesce(F.col(f"o.{c}"), F.lit(0))).alias(c)
            if c in ("rows", "goals_n", "assists_n", "minutes_n")
            else (
                F.when(F.col(f"n.{c}").isNull() & F.col(f"o.{c}").isNull(), F.lit(None)).otherwise(
                    F.coalesce(F.col(f"n.{c}"), F.lit(0)) + F.coalesce(F.col(f"o.{c}"), F.lit(0))
                )
            ).alias(c)
            for c in SUM_COLUMNS
        ],
    )
    write_batch(merged, seq, f"{store_dir}/log")
    _record(spark, store_dir, seq, fingerprint)
    return True


def stored_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current per-player statistics of the store."""
    applied = [seq for seq, _ in _applied(spark, store_dir)]
    return stats_from_sums(current_rows(spark, f"{store_dir}/log", ["player_name"], applied))
