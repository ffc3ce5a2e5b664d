"""Tests selection on past matches: learn who starts from earlier matches, then pick the starters of later ones."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamsheet.functions.scores import total_performance_score
from teamsheet.operators.form import player_form_before_match
from teamsheet.sources.schemas import SKILLS
from teamsheet.streaming.sinks import stored

MATCH = ["team_name", "match_date", "opponent"]
#: Matches grow old: the number of them counts by its logarithm.
_FORM = ["ln(1 + experience)", "ln(1 + match_frequency)", "avg_goals", "avg_assists", "avg_minutes_played", "yellow_card_rate", "red_card_rate"]


def best_roster_rows(roster: DataFrame) -> DataFrame:
    """One row per team and player: that with the highest total performance score, then the highest skills."""
    row = F.struct(total_performance_score().alias("total_performance_score"), *SKILLS)
    return roster.groupBy("team_name", F.col("name").alias("player_name")).agg(F.max(row).alias("_best")).select("team_name", "player_name", "_best.*")


def with_roster_rows(form: DataFrame, roster: DataFrame) -> DataFrame:
    """Each row of form with the best roster row of that team and player, nulls without one.

    A player's roster rows of all teams are looked up at once, so form stays where its running sums put it.
    """
    best = best_roster_rows(roster.where("team_name IS NOT NULL"))
    columns = [c for c in best.columns if c not in ("team_name", "player_name")]
    teams = F.map_from_entries(F.collect_list(F.struct("team_name", F.struct(*columns)))).alias("_teams")
    found = form.join(best.groupBy("player_name").agg(teams), "player_name", "left").withColumn("_best", F.col("_teams")[F.col("team_name")])
    return found.select(*form.columns, "_best.*")


def start_features(rows: DataFrame) -> Column:
    """What is known before the match: the player's form, whether there is any, and the roster skills (0 if unknown)."""
    known = [F.expr(c) for c in _FORM] + [(F.col("experience") > 0).cast("double"), F.col("power").isNotNull().cast("double")]
    return array_to_vector(F.array(*(F.coalesce(c.cast("double"), F.lit(0.0)) for c in [*known, *map(F.col, SKILLS)])))


def hits(players: DataFrame, score: str) -> Column:
    """Marks the starters among the best-scored players of a match, taking as many as there were starters."""
    order = Window.partitionBy(*MATCH).orderBy(F.desc(score), "player_name")
    return ((F.row_number().over(order) <= F.col("starters")) & F.col("started")).cast("bigint")


def selection_backtest(appearances: DataFrame, roster: DataFrame, since: str) -> DataFrame:
    """One row per match from the day ``since`` on: its players and starters, and how many starters were picked.

    A classifier of ``started`` learns from matches before that day alone, on what was known before each of them.
    ``model_hits`` counts the starters among its most probable players, ``rule_hits`` those among the players
    with the highest total performance score (0 if not on the roster). Both take as many as really started, ties
    by name. Appearances without a player or entry time don't count. Repeated names count once and started if any
    row says so.

    What is known before each match is worked out once and stored, as both learning and testing read it.
    """
    form = player_form_before_match(appearances).where("started IS NOT NULL")
    rows = stored(with_roster_rows(form, roster), "form-before-match")
    rows = rows.withColumn("features", start_features(rows))
    later = F.col("match_date") >= F.lit(since).cast("date")
    training = rows.where(~later).select("features", F.col("started").cast("double").alias("label"))
    test = rows.where(later)
    kinds = training.agg(F.count_distinct("label")).first()[0]
    if kinds == 2:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(training)
        test = model.transform(test).withColumn("chance", vector_to_array("probability")[1])
    else:
        test = test.withColumn("chance", F.lit(0.5))
    players = test.groupBy(*MATCH, "player_name").agg(
        F.max("started").alias("started"), F.max("chance").alias("chance"), F.max(F.coalesce("total_performance_score", F.lit(0.0))).alias("rule")
    )
    counted = players.withColumn("starters", F.count_if("started").over(Window.partitionBy(*MATCH)))
    picked = counted.select(*MATCH, "starters", hits(counted, "chance").alias("model_hits"), hits(counted, "rule").alias("rule_hits"))
    return picked.groupBy(*MATCH).agg(
        F.count(F.lit(1)).alias("players"), F.max("starters").alias("starters"), F.sum("model_hits").alias("model_hits"), F.sum("rule_hits").alias("rule_hits")
    )
