"""Selection requests arriving on a stream: validation, line-ups and tactical plans.

Requests are de-duplicated on (team_name, match_date) with streaming state,
so a request repeated later, or replayed after a restart, is emitted once.
Each micro-batch routes invalid requests to a rejects log; both logs are
written per batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.learning import forest
from teamsheet.learning.models import SelectionModel
from teamsheet.operators.fixtures import REQUEST_KEY
from teamsheet.operators.tactics import PLAN_FIELDS, formation_choice
from teamsheet.sources.schemas import REQUESTS
from teamsheet.sources.tables import Tables
from teamsheet.streaming.aggregates import read_feed_stream
from teamsheet.streaming.sinks import appended_rows, stored, write_batch
from teamsheet.streaming.state import state_partitions


def fixture_counts(appearances: DataFrame) -> DataFrame:
    """Static appearance rows per (team, date), reduced and stored once so that no micro-batch reads the feed."""
    return stored(appearances.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("fixture_rows")), "fixture-counts")


def checked_requests(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct requests of one micro-batch joined to the static fixture counts."""
    rows = F.coalesce(F.col("fixture_rows"), F.lit(0)).cast("bigint")
    return requests.join(counts, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        rows.alias("fixture_rows"),
        (rows > 0).alias("accepted"),
        F.when(rows > 0, F.lit(None).cast("string")).otherwise(F.lit("no_fixture")).alias("reason"),
    )


def _process(spark: SparkSession, source: str, counts: DataFrame, route: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every request that has arrived since the last run to ``route``, checked, batch by batch.

    The stream itself only drops repeats. The fixture counts are joined to each batch's stored requests:
    Spark can't plan a streaming de-duplication below a join with a table that is too large to broadcast.
    """
    distinct = read_feed_stream(spark, source, REQUESTS).select(*REQUEST_KEY).dropDuplicates(REQUEST_KEY)

    def check(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.persist()
        checked = checked_requests(arrived, counts).persist()
        route(checked, batch_id)
        checked.unpersist()
        arrived.unpersist()

    with state_partitions(spark):
        query = (
            distinct.writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(check)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def run_request_validation(
    spark: SparkSession, source: str, appearances: DataFrame, checkpoint: str, out_dir: str
) -> None:
    """Validate every arrived request; accepted and rejected requests go to separate logs."""
    counts = fixture_counts(appearances)

    def route(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("accepted"), batch_id, f"{out_dir}/accepted")
        write_batch(batch.where("NOT accepted"), batch_id, f"{out_dir}/rejected")

    _process(spark, source, counts, route, checkpoint)


def validation_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return appended_rows(spark, f"{out_dir}/accepted").unionByName(appended_rows(spark, f"{out_dir}/rejected"))


def run_request_lineups(
    spark: SparkSession,
    source: str,
    tables: Tables,
    model_dir: str,
    checkpoint: str,
    out_dir: str,
) -> None:
    """Pick line-ups for arriving requests with a selection model saved earlier.

    Every available player is scored once before the stream starts. Each
    batch ranks those of its valid requests, plans and deals them into slots
    like the batch job; invalid requests go to the rejects log.
    """
    from teamsheet.plans.selection import scored_candidates, squads_of

    scored = stored(scored_candidates(tables, SelectionModel.load(model_dir), tables.roster), "scored-candidates")
    counts = fixture_counts(tables.appearances)

    def route(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("NOT accepted").select(*REQUEST_KEY, "reason"), batch_id, f"{out_dir}/rejected")
        valid = batch.where("accepted").select(*REQUEST_KEY)
        candidates = scored.join(valid.select("team_name"), "team_name", "left_semi")
        write_batch(squads_of(tables, candidates, valid), batch_id, f"{out_dir}/squads")

    _process(spark, source, counts, route, checkpoint)


def run_request_plans(
    spark: SparkSession,
    source: str,
    tables: Tables,
    model_dir: str,
    checkpoint: str,
    out_dir: str,
) -> None:
    """Plan the tactics of arriving requests with a plan model saved earlier.

    Apart from the formation, a plan depends on the team alone. So every team with a fixture is planned
    once before the stream starts, and a batch only looks up the plans of its valid requests. Invalid
    requests go to the rejects log.
    """
    from teamsheet.plans.selection import learned_plans

    counts = fixture_counts(tables.appearances)
    teams = counts.groupBy("team_name").agg(F.max("match_date").alias("match_date"))
    plans = learned_plans(tables, teams, forest.load(spark, model_dir))
    plans = stored(plans.select("team_name", *PLAN_FIELDS, "source"), "team-plans")

    def route(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("NOT accepted").select(*REQUEST_KEY, "reason"), batch_id, f"{out_dir}/rejected")
        planned = batch.where("accepted").join(plans, "team_name")
        planned = planned.select(*REQUEST_KEY, *PLAN_FIELDS, formation_choice(*REQUEST_KEY).alias("formation"), "source")
        write_batch(planned, batch_id, f"{out_dir}/plans")

    _process(spark, source, counts, route, checkpoint)
