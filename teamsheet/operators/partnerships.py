"""How often a team wins when two players both start, and when only one of them does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamsheet.operators.tactics import lineup_members


def starting_partnerships(match_history: DataFrame) -> DataFrame:
    """One row for every team and pair of players that share a line-up.

    Line-ups recorded twice, and names listed twice in one, count once. Rows without a team or a line-up are
    left out. Line-ups with only one of the two follow from both players' own totals, so they are never listed.
    """
    recorded = match_history.where("team_name IS NOT NULL AND selected_players IS NOT NULL").distinct()
    won = F.coalesce(F.col("winning_team") == F.col("team_name"), F.lit(False)).alias("won")
    lineups = recorded.select("team_name", won, F.array_sort(F.array_distinct(lineup_members(recorded))).alias("names"))
    names = F.col("names")
    mates = F.transform(names, lambda a, i: F.transform(F.slice(names, i + 2, F.size(names)), lambda b: F.struct(a.alias("player_a"), b.alias("player_b"))))
    counts = lambda kind: (F.count(F.lit(1)).alias(f"matches_{kind}"), F.count_if("won").alias(f"wins_{kind}"))
    pairs = lineups.select("team_name", "won", F.explode(F.flatten(mates)).alias("pair")).groupBy("team_name", "pair.player_a", "pair.player_b").agg(*counts("together"))
    alone = lineups.select("team_name", "won", F.explode("names").alias("name")).groupBy("team_name", "name").agg(*counts("all"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.toDF("team_name", f"player_{side}", f"matches_{side}", f"wins_{side}"), ["team_name", f"player_{side}"])
    for count in ("matches", "wins"):
        pairs = pairs.withColumn(f"{count}_apart", F.col(f"{count}_a") + F.col(f"{count}_b") - 2 * F.col(f"{count}_together"))
    rate = lambda kind: F.try_divide(F.col(f"wins_{kind}").cast("double"), F.col(f"matches_{kind}")).alias(f"win_rate_{kind}")
    return pairs.select(
        "team_name", "player_a", "player_b", "matches_together", "wins_together", rate("together"), "matches_apart", "wins_apart", rate("apart")
    )


STARTING_PARTNERSHIPS_SQL = r"""
WITH lineups AS (
  SELECT row_number() OVER () AS id, team_name, coalesce(winning_team = team_name, false) AS won, selected_players
  FROM (SELECT DISTINCT * FROM match_history WHERE selected_players IS NOT NULL)),
listed AS (
  SELECT DISTINCT id, team_name, won, name
  FROM (SELECT id, team_name, won, regexp_replace(unnest(string_split(selected_players, ',')), '^\s+|\s+$', '', 'g') AS name FROM lineups)
  WHERE name <> ''),
pairs AS (
  SELECT DISTINCT a.team_name, a.name AS player_a, b.name AS player_b FROM listed a JOIN listed b ON a.id = b.id AND a.name < b.name),
shared AS (
  SELECT p.team_name, player_a, player_b, l.id, any_value(l.won) AS won, count(*) AS present
  FROM pairs p JOIN listed l ON l.team_name = p.team_name AND l.name IN (player_a, player_b) GROUP BY ALL)
SELECT team_name, player_a, player_b,
       count(*) FILTER (present = 2) AS matches_together, count(*) FILTER (present = 2 AND won) AS wins_together,
       count(*) FILTER (present = 2 AND won) / count(*) FILTER (present = 2) AS win_rate_together,
       count(*) FILTER (present = 1) AS matches_apart, count(*) FILTER (present = 1 AND won) AS wins_apart,
       count(*) FILTER (present = 1 AND won) / nullif(count(*) FILTER (present = 1), 0) AS win_rate_apart
FROM shared GROUP BY ALL
"""
