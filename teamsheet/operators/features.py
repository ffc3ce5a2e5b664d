"""Per-player features for ranking and for the selection model.

Appearance statistics are aggregated once per player (and per team and
player for match frequency) and attached by left joins, so the big feed is
reduced before it meets any roster or training row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamsheet.functions.hashing import key_hash
from teamsheet.functions.scores import anti_action, offensive_stamina_ratio, total_performance_score
from teamsheet.operators.appearance_stats import player_appearance_stats, team_match_frequency


def player_scalar_scores(roster: DataFrame) -> DataFrame:
    """Anti-action, total performance score and offence-to-stamina ratio of every roster row."""
    return roster.select(
        "team_name",
        "name",
        anti_action().alias("anti_action"),
        total_performance_score().alias("total_performance_score"),
        offensive_stamina_ratio().alias("offensive_stamina_ratio"),
    )


def attach_appearance_features(rows: DataFrame, appearances: DataFrame, team_col: str | None = "team_name") -> DataFrame:
    """Left-join per-player statistics (and per-team frequency when ``team_col`` is given).

    A player with no appearances gets 0 for every statistic.
    """
    stats = player_appearance_stats(appearances).withColumnRenamed("player_name", "name")
    out = rows.join(stats, "name", "left")
    if team_col is not None:
        freq = team_match_frequency(appearances).select(
            F.col("team_name").alias(team_col), F.col("player_name").alias("name"), "match_frequency"
        )
        out = out.join(freq, [team_col, "name"], "left")
    zero_long = ["experience"] + (["match_frequency"] if team_col is not None else [])
    zero_double = ["avg_goals", "avg_assists", "avg_minutes_played", "yellow_card_rate", "red_card_rate"]
    for c in zero_long:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    for c in zero_double:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)).cast("double"))
    return out


def player_feature_table(roster: DataFrame, appearances: DataFrame) -> DataFrame:
    """Every roster row with anti-action, appearance statistics, frequency and scalar scores."""
    rows = attach_appearance_features(roster, appearances, "team_name")
    return rows.select(
        "team_name",
        "name",
        anti_action().alias("anti_action"),
        "match_frequency",
        "experience",
        "avg_goals",
        "avg_assists",
        "avg_minutes_played",
        "yellow_card_rate",
        "red_card_rate",
        total_performance_score().alias("total_performance_score"),
        offensive_stamina_ratio().alias("offensive_stamina_ratio"),
    )


def drawn_coach_rating(name: Column | str = "name") -> Column:
    """A reproducible rating from 1 to 4 for a player without a known rating."""
    return (F.lit(1) + key_hash("coach_rating", name) % F.lit(4)).cast("bigint")


def override_ratings(coach_overrides: DataFrame) -> DataFrame:
    """One override per name: the largest rating given."""
    return coach_overrides.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.max("coach_rating").alias("_override")
    )


def coach_rating_resolution(roster: DataFrame, coach_overrides: DataFrame, training: DataFrame) -> DataFrame:
    """One coach rating per distinct roster name: override, else stored, else drawn."""
    names = roster.select("name").where(F.col("name").isNotNull()).distinct()
    stored = training.where(F.col("coach_rating").isNotNull()).groupBy("name").agg(
        F.max("coach_rating").alias("_stored")
    )
    rows = names.join(override_ratings(coach_overrides), "name", "left").join(stored, "name", "left")
    return rows.select(
        "name",
        F.coalesce("_override", "_stored", drawn_coach_rating()).cast("bigint").alias("coach_rating"),
        F.when(F.col("_override").isNotNull(), "override")
        .when(F.col("_stored").isNotNull(), "stored")
        .otherwise("drawn")
        .alias("rating_source"),
    )


def selection_training_table(
    training: DataFrame, appearances: DataFrame, coach_overrides: DataFrame, draw_ratings: bool = True
) -> DataFrame:
    """The labelled selection table: eight model features per training row and the label.

    Stored power, skills, match frequency and experience are kept as given;
    average goals and assists are recomputed from appearances; the coach
    rating prefers an override, then the row's stored value, then a draw.
    Without ``draw_ratings`` an unknown rating stays null.
    """
    drawn = [drawn_coach_rating()] if draw_ratings else []
    stats = player_appearance_stats(appearances).select(
        F.col("player_name").alias("name"), F.col("avg_goals").alias("_g"), F.col("avg_assists").alias("_a")
    )
    rows = training.join(stats, "name", "left").join(override_ratings(coach_overrides), "name", "left")
    return rows.select(
        "name",
        "power",
        "match_frequency",
        "experience",
        "defensive_skill",
        "offensive_skill",
        F.coalesce("_g", F.lit(0.0)).alias("avg_goals"),
        F.coalesce("_a", F.lit(0.0)).alias("avg_assists"),
        F.coalesce("_override", "coach_rating", *drawn).cast("bigint").alias("coach_rating"),
        F.col("selected").cast("double").alias("label"),
    )


PLAYER_SCALAR_SCORES_SQL = """
SELECT team_name, name, (defensive_skill + offensive_skill) / 2.0 AS anti_action,
       (coalesce(power, 0) + coalesce(speed, 0) + coalesce(stamina, 0) + coalesce(agility, 0))::DOUBLE
         AS total_performance_score,
       offensive_skill / nullif(stamina, 0)::DOUBLE AS offensive_stamina_ratio
FROM roster
"""

PLAYER_FEATURE_TABLE_SQL = """
WITH stats AS (
  SELECT player_name, count(*) AS experience, avg(goals) AS g, avg(assists) AS a, avg(minutes_played) AS m,
         coalesce(sum(yellow_cards), 0) / count(*) AS y, coalesce(sum(red_cards), 0) / count(*) AS r
  FROM appearances WHERE player_name IS NOT NULL GROUP BY player_name),
freq AS (
  SELECT team_name, player_name, count(*) AS n FROM appearances
  WHERE player_name IS NOT NULL GROUP BY team_name, player_name)
SELECT ro.team_name, ro.name, (ro.defensive_skill + ro.offensive_skill) / 2.0 AS anti_action,
       coalesce(f.n, 0)::BIGINT AS match_frequency, coalesce(s.experience, 0)::BIGINT AS experience,
       coalesce(s.g, 0)::DOUBLE AS avg_goals, coalesce(s.a, 0)::DOUBLE AS avg_assists,
       coalesce(s.m, 0)::DOUBLE AS avg_minutes_played, coalesce(s.y, 0)::DOUBLE AS yellow_card_rate,
       coalesce(s.r, 0)::DOUBLE AS red_card_rate,
       (coalesce(ro.power, 0) + coalesce(ro.speed, 0) + coalesce(ro.stamina, 0) + coalesce(ro.agility, 0))::DOUBLE
         AS total_performance_score,
       ro.offensive_skill / nullif(ro.stamina, 0)::DOUBLE AS offensive_stamina_ratio
FROM roster ro
LEFT JOIN stats s ON s.player_name = ro.name
LEFT JOIN freq f ON f.team_name = ro.team_name AND f.player_name = ro.name
"""


def _duck_drawn_rating(name_sql: str) -> str:
    """DuckDB spelling of :func:`drawn_coach_rating` for reference SQL."""
    return f"(1 + (('0x' || substr(md5('42|coach_rating|' || {name_sql}), 1, 8))::BIGINT % 4))"


COACH_RATING_RESOLUTION_SQL = f"""
WITH names AS (SELECT DISTINCT name FROM roster WHERE name IS NOT NULL),
ov AS (SELECT name, max(coach_rating) AS r FROM coach_overrides WHERE name IS NOT NULL GROUP BY name),
st AS (SELECT name, max(coach_rating) AS r FROM training WHERE coach_rating IS NOT NULL GROUP BY name)
SELECT n.name, coalesce(ov.r, st.r, {_duck_drawn_rating("n.name")})::BIGINT AS coach_rating,
       CASE WHEN ov.r IS NOT NULL THEN 'override' WHEN st.r IS NOT NULL THEN 'stored' ELSE 'drawn' END
         AS rating_source
FROM names n LEFT JOIN ov ON ov.name = n.name LEFT JOIN st ON st.name = n.name
"""

SELECTION_TRAINING_TABLE_SQL = f"""
WITH stats AS (
  SELECT player_name, avg(goals) AS g, avg(assists) AS a FROM appearances
  WHERE player_name IS NOT NULL GROUP BY player_name),
ov AS (SELECT name, max(coach_rating) AS r FROM coach_overrides WHERE name IS NOT NULL GROUP BY name)
SELECT t.name, t.power, t.match_frequency, t.experience, t.defensive_skill, t.offensive_skill,
       coalesce(s.g, 0)::DOUBLE AS avg_goals, coalesce(s.a, 0)::DOUBLE AS avg_assists,
       coalesce(ov.r, t.coach_rating, {_duck_drawn_rating("t.name")})::BIGINT AS coach_rating,
       t.selected::DOUBLE AS label
FROM training t LEFT JOIN stats s ON s.player_name = t.name LEFT JOIN ov ON ov.name = t.name
"""
