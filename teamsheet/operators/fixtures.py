"""Selection requests: validation against the appearances feed, and request building.

A request is a (team_name, match_date) pair; repeated requests count once.
It is valid when the appearances feed holds at least one row for exactly that
team and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


REQUEST_KEY = ["team_name", "match_date"]


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct (team_name, match_date) pairs of the requests."""
    return requests.select(*REQUEST_KEY).distinct()


def validate_requests(requests: DataFrame, appearances: DataFrame) -> DataFrame:
    """Every distinct request with its fixture row count, accepted flag and reject reason.

    The appearances scan keeps only the two key columns. The planner decides
    from measured sizes whether the request keys are broadcast, so that the
    feed is filtered and counted before any shuffle.
    """
    keys = request_keys(requests)
    counts = (
        appearances.select(*REQUEST_KEY)
        .join(keys, REQUEST_KEY, "inner")
        .groupBy(*REQUEST_KEY)
        .agg(F.count(F.lit(1)).alias("fixture_rows"))
    )
    rows = F.coalesce(F.col("fixture_rows"), F.lit(0)).cast("bigint")
    out = keys.join(counts, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        rows.alias("fixture_rows"),
        (rows > 0).alias("accepted"),
        F.when(rows > 0, F.lit(None).cast("string")).otherwise(F.lit("no_fixture")).alias("reason"),
    )
    return out


def valid_requests(requests: DataFrame, appearances: DataFrame) -> DataFrame:
    """The distinct requests that name a real fixture."""
    return validate_requests(requests, appearances).where("accepted").select(*REQUEST_KEY)


def rejected_requests(requests: DataFrame, appearances: DataFrame) -> DataFrame:
    """The distinct requests that name no fixture, with the reason."""
    return validate_requests(requests, appearances).where(~F.col("accepted")).select(*REQUEST_KEY, "reason")


def request_opponents(requests: DataFrame) -> DataFrame:
    """One opponent per request: the largest non-null opponent named for that team and date."""
    return requests.groupBy(*REQUEST_KEY).agg(F.max("opponent").alias("opponent"))


def rejected_opponents(requests: DataFrame) -> DataFrame:
    """The opponents that ``request_opponents`` passes over, because the request names another one too."""
    named = requests.where(F.col("opponent").isNotNull()).select(*REQUEST_KEY, "opponent").distinct()
    return named.join(request_opponents(requests), [*REQUEST_KEY, "opponent"], "left_anti").withColumn("reason", F.lit("other_opponent"))


def latest_fixture_requests(appearances: DataFrame) -> DataFrame:
    """Each team's latest match date and every opponent it met that day, with the row count.

    The feed is first reduced to one row per (team, date, opponent); the
    per-team window then runs over that small table, not over raw rows.
    """
    fixtures = appearances.groupBy("team_name", "match_date", "opponent").agg(
        F.count(F.lit(1)).alias("fixture_rows")
    )
    latest = F.max("match_date").over(Window.partitionBy("team_name"))
    return (
        fixtures.withColumn("_latest", latest)
        .where(F.col("match_date") == F.col("_latest"))
        .select("team_name", "match_date", "opponent", "fixture_rows")
    )


def request_rosters(requests: DataFrame, roster: DataFrame) -> DataFrame:
    """Each distinct request joined to its team's roster rows (repeats kept)."""
    keys = request_keys(requests)
    return roster.join(keys, "team_name", "inner").select(
        "team_name",
        "match_date",
        "name",
        "position",
        "power",
        "speed",
        "stamina",
        "agility",
        "defensive_skill",
        "offensive_skill",
    )


FIXTURE_REQUEST_VALIDATION_SQL = """
WITH keys AS (SELECT DISTINCT team_name, match_date FROM requests),
counts AS (
  SELECT a.team_name, a.match_date, count(*) AS n
  FROM appearances a JOIN keys k ON a.team_name = k.team_name AND a.match_date = k.match_date
  GROUP BY a.team_name, a.match_date)
SELECT k.team_name, k.match_date,
       coalesce(c.n, 0)::BIGINT AS fixture_rows,
       coalesce(c.n, 0) > 0 AS accepted,
       CASE WHEN coalesce(c.n, 0) > 0 THEN NULL ELSE 'no_fixture' END AS reason
FROM keys k LEFT JOIN counts c ON k.team_name = c.team_name AND k.match_date = c.match_date
"""

LATEST_FIXTURE_REQUESTS_SQL = """
WITH latest AS (SELECT team_name, max(match_date) AS match_date FROM appearances GROUP BY team_name)
SELECT a.team_name, a.match_date, a.opponent, count(*) AS fixture_rows
FROM appearances a JOIN latest l ON a.team_name = l.team_name AND a.match_date = l.match_date
GROUP BY a.team_name, a.match_date, a.opponent
"""

REQUEST_ROSTERS_SQL = """
WITH keys AS (SELECT DISTINCT team_name, match_date FROM requests)
SELECT r.team_name, k.match_date, r.name, r.position, r.power, r.speed, r.stamina, r.agility,
       r.defensive_skill, r.offensive_skill
FROM roster r JOIN keys k ON r.team_name = k.team_name
"""

# Distinct requests that name a fixture, as a reusable SQL fragment.
VALID_REQUESTS_CTE = """
valid AS (
  SELECT DISTINCT r.team_name, r.match_date FROM requests r
  WHERE EXISTS (SELECT 1 FROM appearances a
                WHERE a.team_name = r.team_name AND a.match_date = r.match_date))
"""
