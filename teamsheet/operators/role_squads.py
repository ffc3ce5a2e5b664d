"""Squads whose players keep their own roles, in the formation that a team can fill best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamsheet.functions.constants import FORMATION_NAMES
from teamsheet.functions.scores import total_performance_score
from teamsheet.operators.eligibility import ELIGIBLE_CTE, eligible_rows
from teamsheet.operators.fixtures import REQUEST_KEY

#: Roles from the back to the front, in the order in which a formation's name counts the last three.
ROLES = ["Goalkeeper", "Defender", "Midfielder", "Forward"]


def role_places() -> list[tuple[str, str, int]]:
    """(formation, role, place) for the eleven places of every formation. There is one goalkeeper."""
    sizes = {name: [1, *map(int, name.split("-"))] for name in FORMATION_NAMES}
    return [(name, role, place) for name, own in sizes.items() for role, n in zip(ROLES, own) for place in range(1, n + 1)]


def role_balanced_squads(valid: DataFrame, roster: DataFrame, substitutes: DataFrame, warmups: DataFrame) -> DataFrame:
    """Eleven places for every valid request, in the formation that its eligible players fill best.

    A role's places go to its candidates by total performance score, then by name, and stay empty when there are
    no more. The formation with the most filled places wins, then the one with the higher total score, then the
    first by name. The choice doesn't depend on the date, so it is made once for each team.
    """
    candidates = eligible_rows(valid, roster, substitutes, warmups).where(F.col("position").isin(ROLES))
    scored = candidates.select("team_name", F.col("position").alias("role"), "name", total_performance_score().alias("total_performance_score"))
    order = Window.partitionBy("team_name", "role").orderBy(F.desc("total_performance_score"), "name")
    most = max(place for _, _, place in role_places())
    ranked = scored.withColumn("place", F.row_number().over(order).cast("bigint")).where(F.col("place") <= most)
    places = F.array(*(F.struct(F.lit(f).alias("formation"), F.lit(r).alias("role"), F.lit(p).cast("bigint").alias("place")) for f, r, p in role_places()))
    teams = valid.select("team_name").distinct().select("team_name", F.inline(places))
    filled = teams.join(ranked, ["team_name", "role", "place"], "left")
    squad = F.collect_list(F.struct("role", "place", "name", "total_performance_score"))
    formations = filled.groupBy("team_name", "formation").agg(
        F.count("name").alias("players"), F.coalesce(F.sum("total_performance_score"), F.lit(0.0)).alias("total"), squad.alias("squad")
    )
    best = formations.groupBy("team_name").agg(F.min_by(F.struct("formation", "squad"), F.struct(-F.col("players"), -F.col("total"), "formation")).alias("best"))
    return valid.join(best, "team_name").select(*REQUEST_KEY, "best.formation", F.inline("best.squad"))


ROLE_BALANCED_SQUADS_SQL = (
    ELIGIBLE_CTE
    + f""",
places(formation, role, place) AS (VALUES {", ".join(map(str, role_places()))}),
ranked AS (
  SELECT team_name, match_date, position AS role, name,
         (coalesce(power, 0) + coalesce(speed, 0) + coalesce(stamina, 0) + coalesce(agility, 0))::DOUBLE AS total_performance_score,
         row_number() OVER (PARTITION BY team_name, match_date, position ORDER BY
           coalesce(power, 0) + coalesce(speed, 0) + coalesce(stamina, 0) + coalesce(agility, 0) DESC, name) AS place
  FROM eligible),
filled AS (
  SELECT v.team_name, v.match_date, p.formation, p.role, p.place, r.name, r.total_performance_score
  FROM valid v CROSS JOIN places p LEFT JOIN ranked r
    ON r.team_name = v.team_name AND r.match_date = v.match_date AND r.role = p.role AND r.place = p.place),
chosen AS (
  SELECT team_name, match_date, formation FROM filled GROUP BY team_name, match_date, formation
  QUALIFY row_number() OVER (PARTITION BY team_name, match_date
    ORDER BY count(name) DESC, coalesce(sum(total_performance_score), 0) DESC, formation) = 1)
SELECT team_name, match_date, formation, role, place::BIGINT AS place, name, total_performance_score
FROM filled SEMI JOIN chosen USING (team_name, match_date, formation)
"""
)
