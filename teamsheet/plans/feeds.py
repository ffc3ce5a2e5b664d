"""Jobs over single feeds: appearance aggregates, request checks, match history, source quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamsheet.learning import metrics
from teamsheet.operators import (
    appearance_stats,
    features,
    feed_repair,
    fixtures,
    form,
    partnerships,
    quality,
    ratings,
    reconciliation,
    tactics,
)
from teamsheet.session import work_dir
from teamsheet.sources import files
from teamsheet.sources.schemas import MATCH_HISTORY, TABLES
from teamsheet.sources.tables import Tables


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir, verify=True)


def team_match_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return appearance_stats.team_match_frequency(_tables(spark, base_dir).appearances)


def head_to_head_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return appearance_stats.head_to_head_frequency(_tables(spark, base_dir).appearances)


def player_appearance_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return appearance_stats.player_appearance_stats(_tables(spark, base_dir).appearances)


def player_form_before_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return form.player_form_before_match(_tables(spark, base_dir).appearances)


def appearance_feed_repair(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired feed and the quarantined rows, and return the repaired feed as read back."""
    t = _tables(spark, base_dir)
    out = out_dir or work_dir(spark, "appearance-feed")
    repaired = feed_repair.repaired_appearances(t.appearances, t.roster)
    repaired.write.mode("overwrite").parquet(f"{out}/repaired")
    feed_repair.quarantined_appearances(t.appearances).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(repaired.schema).parquet(f"{out}/repaired")


def latest_fixture_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return fixtures.latest_fixture_requests(_tables(spark, base_dir).appearances)


def request_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return fixtures.request_rosters(t.requests, t.roster)


def fixture_request_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate requests, write accepted and rejected tables, and return both as read back."""
    t = _tables(spark, base_dir)
    checked = fixtures.validate_requests(t.requests, t.appearances)
    out = out_dir or work_dir(spark, "request-validation")
    checked.where("accepted").write.mode("overwrite").parquet(f"{out}/accepted")
    checked.where("NOT accepted").write.mode("overwrite").parquet(f"{out}/rejected")
    accepted = spark.read.schema(checked.schema).parquet(f"{out}/accepted")
    rejected = spark.read.schema(checked.schema).parquet(f"{out}/rejected")
    return accepted.unionByName(rejected)


def plan_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return tactics.plan_win_rates(_tables(spark, base_dir).match_history)


def history_lineup_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return tactics.history_lineup_members(_tables(spark, base_dir).match_history)


def plan_label_codec(spark: SparkSession, base_dir: str) -> DataFrame:
    return tactics.plan_label_codec(_tables(spark, base_dir).match_history)


def plan_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return tactics.plan_one_hot(_tables(spark, base_dir).match_history)


def plan_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return tactics.plan_feature_table(t.match_history, t.roster)


def match_history_csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write match history as headed CSV and read it back, fail-fast, against the declared schema."""
    history = _tables(spark, base_dir).match_history
    path = out_dir or work_dir(spark, "match-history-csv")
    files.write_csv(history, path)
    return files.read_csv(spark, path, MATCH_HISTORY)


def starting_partnerships(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a team wins with both, or only one, of two players in its line-up."""
    return partnerships.starting_partnerships(_tables(spark, base_dir).match_history)


def team_strength_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams rated by their results and by the strength of those they met."""
    return ratings.team_strength_ratings(_tables(spark, base_dir).match_history)


def match_record_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where match history and appearances disagree about a match."""
    t = _tables(spark, base_dir)
    return reconciliation.match_record_reconciliation(t.match_history, t.appearances, t.roster)


SOURCE_TABLES = ["roster", "substitutes", "warmups", "appearances", "training", "match_history", "requests", "coach_overrides"]


def source_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.source_quality_profile({name: getattr(t, name) for name in SOURCE_TABLES})


def training_sufficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.training_sufficiency(t.training, t.match_history, t.positions)


def holdout_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the fixed stand-in rule against recorded selections."""
    return metrics.accuracy_table(metrics.stand_in_predictions(_tables(spark, base_dir).training))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class report of the fixed stand-in rule against recorded selections."""
    return metrics.classification_report(metrics.stand_in_predictions(_tables(spark, base_dir).training))


def selection_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return features.selection_training_table(t.training, t.appearances, t.coach_overrides)


def plan_label_codec_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows the label codec rejects: those with an incomplete plan."""
    h = _tables(spark, base_dir).match_history
    return h.where(" OR ".join(f"{c} IS NULL" for c in tactics.PLAN_COLUMNS)).withColumn(
        "reason", F.lit("incomplete_plan")
    )


SOURCE_QUALITY_PROFILE_SQL = quality.source_quality_sql(
    {name: [f.name for f in TABLES[name].fields] for name in SOURCE_TABLES}
)


PLAN_LABEL_CODEC_REJECTS_SQL = """
SELECT *, 'incomplete_plan' AS reason FROM match_history
WHERE plan_offensive_focus IS NULL OR plan_defensive_style IS NULL OR plan_pace IS NULL
"""
