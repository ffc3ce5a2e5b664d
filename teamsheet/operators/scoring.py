"""Scoring features of eligible players, as the selection model sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamsheet.operators import eligibility, features
from teamsheet.operators.appearance_stats import player_appearance_stats, team_match_frequency
from teamsheet.sources.schemas import SKILLS


def eligible_scoring_rows(
    valid: DataFrame,
    roster: DataFrame,
    substitutes: DataFrame,
    warmups: DataFrame,
    appearances: DataFrame,
    coach_overrides: DataFrame,
    training: DataFrame,
    draw_ratings: bool = True,
) -> DataFrame:
    """Eligible rows of each requested team with the eight model features.

    Power and skills come from the roster row; frequency counts appearances
    for the row's team; experience and averages span all teams (0 when
    none); the coach rating is resolved per name. Without ``draw_ratings``
    an unknown rating stays null.
    """
    rows = eligibility.eligible_rows(valid, roster, substitutes, warmups)
    stats = player_appearance_stats(appearances).select(
        F.col("player_name").alias("name"), "experience", "avg_goals", "avg_assists"
    )
    freq = team_match_frequency(appearances).withColumnRenamed("player_name", "name")
    ratings = features.coach_rating_resolution(roster, coach_overrides, training)
    ratings = ratings.select("name", F.when(F.lit(draw_ratings) | (F.col("rating_source") != "drawn"), F.col("coach_rating")).alias("coach_rating"))
    out = (
        rows.join(stats, "name", "left")
        .join(freq, ["team_name", "name"], "left")
        .join(ratings, "name", "left")
    )
    return out.select(
        "team_name",
        "name",
        "position",
        *SKILLS,
        F.coalesce("match_frequency", F.lit(0)).cast("bigint").alias("match_frequency"),
        F.coalesce("experience", F.lit(0)).cast("bigint").alias("experience"),
        F.coalesce("avg_goals", F.lit(0.0)).alias("avg_goals"),
        F.coalesce("avg_assists", F.lit(0.0)).alias("avg_assists"),
        "coach_rating",
    )
