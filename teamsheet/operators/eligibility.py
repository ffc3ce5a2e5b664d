"""Eligibility: which roster players of a requested team may be picked.

A player is eligible when the exact roster name appears on both the
substitute list and the warm-up list. Status values are ignored; being listed
twice adds nothing; a null name never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamsheet.functions.scores import anti_action
from teamsheet.operators.fixtures import VALID_REQUESTS_CTE, valid_requests
from teamsheet.sources.schemas import SKILLS


def listed_names(listing: DataFrame) -> DataFrame:
    """Distinct non-null names of an availability list."""
    return listing.select("name").where(F.col("name").isNotNull()).distinct()


def requested_roster(valid: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster rows of each valid request's team, one copy per request."""
    return roster.join(valid, "team_name", "inner")


def eligible_rows(valid: DataFrame, roster: DataFrame, substitutes: DataFrame, warmups: DataFrame) -> DataFrame:
    """Eligible roster rows of the requested teams, once per team however many dates it plays.

    Eligibility, scores and ranks don't depend on the date, so callers join the dates last.
    """
    return (
        roster.join(valid.select("team_name"), "team_name", "left_semi")
        .join(listed_names(substitutes), "name", "left_semi")
        .join(listed_names(warmups), "name", "left_semi")
    )


def eligible_players(
    requests: DataFrame, roster: DataFrame, substitutes: DataFrame, warmups: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Eligible roster rows per valid request, with anti-action."""
    valid = valid_requests(requests, appearances)
    rows = eligible_rows(valid, roster, substitutes, warmups).join(valid, "team_name")
    return rows.select("team_name", "match_date", "name", "position", *SKILLS, anti_action().alias("anti_action"))


def ineligible_players(
    requests: DataFrame, roster: DataFrame, substitutes: DataFrame, warmups: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Roster rows of valid requests left out, flagged by the list each is missing from."""
    valid = valid_requests(requests, appearances)
    subs = listed_names(substitutes).withColumn("_on_sub", F.lit(True))
    warm = listed_names(warmups).withColumn("_on_warm", F.lit(True))
    rows = requested_roster(valid, roster).join(subs, "name", "left").join(warm, "name", "left")
    return rows.select(
        "team_name",
        "match_date",
        "name",
        F.col("_on_sub").isNull().alias("missing_substitute"),
        F.col("_on_warm").isNull().alias("missing_warmup"),
    ).where(F.col("missing_substitute") | F.col("missing_warmup"))


ELIGIBLE_CTE = (
    "WITH "
    + VALID_REQUESTS_CTE
    + """,
eligible AS (
  SELECT r.*, v.match_date FROM roster r JOIN valid v ON r.team_name = v.team_name
  WHERE r.name IN (SELECT name FROM substitutes WHERE name IS NOT NULL)
    AND r.name IN (SELECT name FROM warmups WHERE name IS NOT NULL))
"""
)

ELIGIBLE_PLAYERS_SQL = (
    ELIGIBLE_CTE
    + """
SELECT team_name, match_date, name, position, power, speed, stamina, agility, defensive_skill,
       offensive_skill, (defensive_skill + offensive_skill) / 2.0 AS anti_action
FROM eligible
"""
)

INELIGIBLE_PLAYERS_SQL = (
    "WITH "
    + VALID_REQUESTS_CTE
    + """
SELECT r.team_name, v.match_date, r.name,
       r.name NOT IN (SELECT name FROM substitutes WHERE name IS NOT NULL) AS missing_substitute,
       r.name NOT IN (SELECT name FROM warmups WHERE name IS NOT NULL) AS missing_warmup
FROM roster r JOIN valid v ON r.team_name = v.team_name
WHERE r.name NOT IN (SELECT name FROM substitutes WHERE name IS NOT NULL)
   OR r.name NOT IN (SELECT name FROM warmups WHERE name IS NOT NULL)
"""
)
