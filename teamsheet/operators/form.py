"""A player's form before each match: statistics that never look at the match itself or at later ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Counters of an appearance, and the statistic that each becomes.
_MEANS = {"goals": "avg_goals", "assists": "avg_assists", "minutes_played": "avg_minutes_played"}
_RATES = {"yellow_cards": "yellow_card_rate", "red_cards": "red_card_rate"}


def player_form_before_match(appearances: DataFrame) -> DataFrame:
    """For every appearance with a player: whether they started, and their statistics up to the day before.

    Earlier rows of the same exact name count for any team, and for ``match_frequency`` those of the same team.
    Rows of the same day never count. Means skip nulls and are 0 when nothing is known; card rates divide the
    cards by all earlier rows.

    Equal appearances are first added up, so the running sums see few rows however often a name occurs. Each
    sum then stands for its own appearances, so they travel once to be counted and once to their player.
    """
    rows = appearances.where(F.col("player_name").isNotNull())
    key = ["player_name", "team_name", "match_date"]
    sums = [F.count(F.lit(1)).alias("rows")]
    sums += [F.sum(c).alias(c) for c in (*_MEANS, *_RATES)] + [F.count(c).alias(f"n_{c}") for c in _MEANS]
    started = (F.lower(F.trim("entry_time")) == "start").alias("started")
    daily = rows.groupBy(*key, "opponent", started).agg(*sums).withColumn("_day", F.datediff("match_date", F.lit("1970-01-01").cast("date")))

    def before(column: str, *group: str) -> Column:
        window = Window.partitionBy("player_name", *group).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    experience = before("rows")
    means = [F.coalesce(F.try_divide(before(c), before(f"n_{c}")), F.lit(0.0)).alias(name) for c, name in _MEANS.items()]
    rates = [F.coalesce(F.try_divide(before(c), experience), F.lit(0.0)).alias(name) for c, name in _RATES.items()]
    form = daily.select(
        *key, "opponent", "started", experience.alias("experience"), before("rows", "team_name").alias("match_frequency"), *means, *rates, "rows"
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("rows").cast("int"))).alias("_copy")
    return form.where("team_name IS NOT NULL AND match_date IS NOT NULL").select("*", copies).drop("rows", "_copy")


PLAYER_FORM_BEFORE_MATCH_SQL = """
SELECT a.player_name, a.team_name, a.match_date, a.opponent, lower(trim(a.entry_time)) = 'start' AS started,
       f.experience, f.match_frequency, f.avg_goals, f.avg_assists, f.avg_minutes_played, f.yellow_card_rate, f.red_card_rate
FROM appearances a JOIN (
  SELECT k.player_name, k.team_name, k.match_date, count(e.player_name) AS experience,
         count(*) FILTER (WHERE e.team_name = k.team_name) AS match_frequency,
         coalesce(avg(e.goals), 0)::DOUBLE AS avg_goals, coalesce(avg(e.assists), 0)::DOUBLE AS avg_assists,
         coalesce(avg(e.minutes_played), 0)::DOUBLE AS avg_minutes_played,
         coalesce(sum(e.yellow_cards) / nullif(count(e.player_name), 0), 0)::DOUBLE AS yellow_card_rate,
         coalesce(sum(e.red_cards) / nullif(count(e.player_name), 0), 0)::DOUBLE AS red_card_rate
  FROM (SELECT DISTINCT player_name, team_name, match_date FROM appearances WHERE player_name IS NOT NULL) k
  LEFT JOIN appearances e ON e.player_name = k.player_name AND e.match_date < k.match_date
  GROUP BY k.player_name, k.team_name, k.match_date) f
  ON f.player_name = a.player_name AND f.team_name = a.team_name AND f.match_date = a.match_date
"""
