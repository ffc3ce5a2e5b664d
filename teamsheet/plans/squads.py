"""Model-free squad jobs: eligibility, line-ups, plans, formation slots, opponents, exports.

Each job reads the feed tables under ``base_dir`` with their declared schemas
and returns a DataFrame; export jobs also write their files under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teamsheet.functions.constants import SELECTION_FEATURES
from teamsheet.functions.scores import total_performance_score
from teamsheet.operators import drift, eligibility, features, lineup, opponents, positions, reports, role_squads, tactics
from teamsheet.operators.fixtures import REQUEST_KEY, rejected_opponents, request_opponents, valid_requests
from teamsheet.operators.scoring import eligible_scoring_rows
from teamsheet.session import work_dir
from teamsheet.sources import files
from teamsheet.sources.tables import Tables


@dataclass
class RuleSquad:
    """The pieces of a model-free selection, shared by the jobs built on it."""

    valid: DataFrame
    lineup: DataFrame
    plan: DataFrame
    dealt: DataFrame


def best_eleven(t: Tables, valid: DataFrame) -> DataFrame:
    """The eligible players with the best performance scores for every row (team_name, match_date) of ``valid``."""
    eligible = eligibility.eligible_rows(valid, t.roster, t.substitutes, t.warmups).withColumn(
        "total_performance_score", total_performance_score()
    )
    return lineup.best_of_requests(eligible, valid, F.col("total_performance_score"))


def rule_squad(t: Tables) -> RuleSquad:
    valid = valid_requests(t.requests, t.appearances)
    top = best_eleven(t, valid)
    bands = tactics.bands_of(lineup.squad_profile_of(top, valid))
    plan = tactics.rule_plan_of(bands, t.match_history)
    dealt = positions.deal_into_slots(top, plan, t.formation_slots, t.positions)
    return RuleSquad(valid, top, plan, dealt)


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir, verify=True)


def eligible_players(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return eligibility.eligible_players(t.requests, t.roster, t.substitutes, t.warmups, t.appearances)


def ineligible_players(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return eligibility.ineligible_players(t.requests, t.roster, t.substitutes, t.warmups, t.appearances)


def rule_lineup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return lineup.rule_lineup(t.requests, t.roster, t.substitutes, t.warmups, t.appearances)


def squad_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return lineup.squad_profile(t.requests, t.roster, t.substitutes, t.warmups, t.appearances)


def squad_tactic_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return tactics.squad_tactic_bands(t.requests, t.roster, t.substitutes, t.warmups, t.appearances)


def rule_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return tactics.rule_plan(t.requests, t.roster, t.substitutes, t.warmups, t.appearances, t.match_history)


def lineup_score_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return lineup.lineup_score_scaling(t.requests, t.roster, t.substitutes, t.warmups, t.appearances)


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return lineup.score_distribution(t.requests, t.roster, t.substitutes, t.warmups, t.appearances)


def score_quartiles_approximate(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineup.score_quartiles_approximate(_tables(spark, base_dir).roster)


def formation_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid request's line-up dealt into its formation's slots."""
    sq = rule_squad(_tables(spark, base_dir))
    return sq.dealt.select(
        *REQUEST_KEY, "formation", "slot", "position_code", "position_name", "lineup_rank", "name"
    )


def rule_squad_rows(sq: RuleSquad) -> DataFrame:
    return sq.dealt.join(
        sq.plan.select(*REQUEST_KEY, "offensive_focus", "defensive_style", "pace"), REQUEST_KEY, "inner"
    ).select(
        *REQUEST_KEY,
        "lineup_rank",
        "name",
        "total_performance_score",
        "offensive_focus",
        "defensive_style",
        "pace",
        "formation",
        "slot",
        F.col("position_name").alias("position"),
    )


def rule_squad_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-free selection: top eleven by score, the rule plan and a formation slot each."""
    return rule_squad_rows(rule_squad(_tables(spark, base_dir)))


def role_balanced_squads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid request's best-filled formation, with a gap where no eligible player has the role."""
    t = _tables(spark, base_dir)
    return role_squads.role_balanced_squads(valid_requests(t.requests, t.appearances), t.roster, t.substitutes, t.warmups)


def selection_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between the training rows and the players to be scored, for every model feature."""
    t = _tables(spark, base_dir)
    training = features.selection_training_table(t.training, t.appearances, t.coach_overrides, draw_ratings=False)
    valid = valid_requests(t.requests, t.appearances)
    rows = eligible_scoring_rows(valid, t.roster, t.substitutes, t.warmups, t.appearances, t.coach_overrides, t.training, draw_ratings=False)
    return drift.feature_drift(training, rows.join(valid, "team_name"), SELECTION_FEATURES)


def unplaced_players(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    top = lineup.rule_lineup(t.requests, t.roster, t.substitutes, t.warmups, t.appearances)
    return positions.unplaced_players_of(top, t.training, t.positions)


def opponent_selection(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shortlist opposing players. Second opponents named for one request are written to a rejects table."""
    t = _tables(spark, base_dir)
    rejected_opponents(t.requests).write.mode("overwrite").parquet(f"{out_dir or work_dir(spark, 'opponents')}/rejected")
    top = lineup.rule_lineup(t.requests, t.roster, t.substitutes, t.warmups, t.appearances)
    cands = opponents.opponent_candidates(t.requests, top, t.appearances)
    return opponents.select_opponents(cands, t.roster, t.appearances)


REPORT_PARTITIONS = T.StructType(
    [T.StructField("match_date", T.DateType(), True), T.StructField("team_name", T.StringType(), True)]
)


def selection_report_lines(squad_rows: DataFrame) -> DataFrame:
    """Report lines of a model-free squad; the score over 400 stands in for a probability."""
    return reports.report_lines(squad_rows, F.col("total_performance_score") / F.lit(400.0))


def export_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write one text report per request and return the lines read back from the files."""
    files.write_text_reports(reports.report_texts(lines), out_dir, ["match_date", "team_name"])
    back = files.read_text_reports(spark, out_dir, REPORT_PARTITIONS)
    return reports.lines_from_texts(back)


def selection_report_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export a plain-text report per valid request and return its lines, read back from disk."""
    sq = rule_squad(_tables(spark, base_dir))
    lines = selection_report_lines(rule_squad_rows(sq))
    return export_reports(spark, lines, out_dir or work_dir(spark, "selection-reports"))


TIMETABLE_SCHEMA = T.StructType(
    [
        T.StructField("player_name", T.StringType(), True),
        T.StructField("team", T.StringType(), True),
        T.StructField("entry_time", T.StringType(), True),
        T.StructField("match_date", T.DateType(), True),
        T.StructField("plan", T.StringType(), True),
        T.StructField("position", T.StringType(), True),
    ]
)


def match_timetable_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the match timetable as headed CSV and return it as read back."""
    t = _tables(spark, base_dir)
    sq = rule_squad(t)
    squad_rows = rule_squad_rows(sq)
    cands = opponents.opponent_candidates(t.requests, sq.lineup, t.appearances)
    opp = opponents.select_opponents(cands, t.roster, t.appearances)
    with_opp = request_opponents(t.requests).where(F.col("opponent").isNotNull()).select(*REQUEST_KEY)
    table = reports.match_timetable(squad_rows, opp, with_opp)
    path = out_dir or work_dir(spark, "match-timetable")
    files.write_csv(table, path)
    return files.read_csv(spark, path, TIMETABLE_SCHEMA)


def player_scalar_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.player_scalar_scores(_tables(spark, base_dir).roster)


def player_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return features.player_feature_table(t.roster, t.appearances)


def coach_rating_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return features.coach_rating_resolution(t.roster, t.coach_overrides, t.training)


def training_position_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return positions.training_position_cleanup(t.training, t.positions)


FORMATION_ASSIGNMENT_SQL = (
    positions.dealt_slots_sql(tactics.RULE_PLAN_SQL)
    + """SELECT d.team_name, d.match_date, d.formation, d.slot, s.position_code, s.position_name, d.lineup_rank, d.name
FROM dealt d JOIN slots s ON s.formation = d.formation AND s.slot = d.slot
"""
)

RULE_SQUAD_SELECTION_SQL = (
    positions.dealt_slots_sql(tactics.RULE_PLAN_SQL)
    + """SELECT d.team_name, d.match_date, d.lineup_rank, d.name, d.total_performance_score, d.offensive_focus,
       d.defensive_style, d.pace, d.formation, d.slot, s.position_name AS position
FROM dealt d JOIN slots s ON s.formation = d.formation AND s.slot = d.slot
"""
)
