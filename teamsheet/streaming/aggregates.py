"""Running aggregates over arriving feeds, kept exact across restarts.

The aggregation state and the source offsets live in the checkpoint, so a
restarted query resumes where it stopped: no row is lost or counted twice.
Late and repeated rows count like any other; no watermark drops anything.
Changed keys are written per micro-batch to an idempotent upsert log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.operators.appearance_stats import stats_from_sums
from teamsheet.sources.schemas import APPEARANCES, MATCH_HISTORY
from teamsheet.streaming.sinks import current_rows, write_batch
from teamsheet.streaming.state import state_partitions


def read_feed_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder or glob), oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source)
    )


def _run(aggregated: DataFrame, checkpoint: str, table_dir: str) -> None:
    with state_partitions(aggregated.sparkSession):
        query = (
            aggregated.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, table_dir))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def player_sums_stream(appearances: DataFrame) -> DataFrame:
    """Additive per-player sums of an appearance stream."""
    return (
        appearances.where(F.col("player_name").isNotNull())
        .groupBy("player_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("goals").alias("goals_sum"),
            F.count("goals").alias("goals_n"),
            F.sum("assists").alias("assists_sum"),
            F.count("assists").alias("assists_n"),
            F.sum("minutes_played").alias("minutes_sum"),
            F.count("minutes_played").alias("minutes_n"),
            F.sum("yellow_cards").alias("yellow_sum"),
            F.sum("red_cards").alias("red_sum"),
        )
    )


def run_player_stats(spark: SparkSession, source: str, checkpoint: str, table_dir: str) -> None:
    """Process every appearance file that has arrived, updating the per-player statistics log."""
    _run(player_sums_stream(read_feed_stream(spark, source, APPEARANCES)), checkpoint, table_dir)


def player_stats_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return stats_from_sums(current_rows(spark, table_dir, ["player_name"]))


def run_team_frequency(spark: SparkSession, source: str, checkpoint: str, table_dir: str) -> None:
    stream = read_feed_stream(spark, source, APPEARANCES)
    agg = (
        stream.where(F.col("player_name").isNotNull())
        .groupBy("team_name", "player_name")
        .agg(F.count(F.lit(1)).alias("match_frequency"))
    )
    _run(agg, checkpoint, table_dir)


def team_frequency_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_rows(spark, table_dir, ["team_name", "player_name"]).select(
        "team_name", "player_name", "match_frequency"
    )


PLAN_KEY = ["team_name", "plan_offensive_focus", "plan_defensive_style", "plan_pace"]


def run_plan_win_rates(spark: SparkSession, source: str, checkpoint: str, table_dir: str) -> None:
    stream = read_feed_stream(spark, source, MATCH_HISTORY)
    complete = stream.where(" AND ".join(f"{c} IS NOT NULL" for c in PLAN_KEY[1:]))
    won = F.coalesce(F.col("winning_team") == F.col("team_name"), F.lit(False))
    agg = complete.groupBy(*PLAN_KEY).agg(F.count(F.lit(1)).alias("matches"), F.count_if(won).alias("wins"))
    _run(agg, checkpoint, table_dir)


def plan_win_rates_table(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = current_rows(spark, table_dir, PLAN_KEY)
    return rows.select(
        *PLAN_KEY,
        F.col("matches").cast("bigint"),
        F.col("wins").cast("bigint"),
        (F.col("wins") / F.col("matches")).cast("double").alias("win_rate"),
    )
