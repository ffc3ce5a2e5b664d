"""Team strength from all recorded results, in which a win counts more the stronger the opponent is.

Every team's rating depends on the ratings of the teams it has met. The equations are solved by conjugate
gradients: each step is one join of the meetings with the current direction, so the work is spread over
tasks however many teams there are, and only a few sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamsheet.session import ensure_checkpoint_dir

#: No rating is further than this from the exact solution.
PRECISION = 1e-11


def match_results(match_history: DataFrame) -> DataFrame:
    """Distinct (match_date, team_a, team_b, winning_team). A match recorded alike by both sides is one result.

    Rows that name one team twice, or a winner that did not play, are left out. A null winner is a draw.
    """
    played = (F.col("team_name") != F.col("opponent")) & F.coalesce(F.col("winning_team").isin(F.col("team_name"), F.col("opponent")), F.lit(True))
    sides = F.least("team_name", "opponent").alias("team_a"), F.greatest("team_name", "opponent").alias("team_b")
    return match_history.where(played).select("match_date", *sides, "winning_team").distinct()


def _meetings(results: DataFrame) -> DataFrame:
    """(team_name, opponent, matches, wins, losses), with every pair of teams from both sides."""
    a, b = F.col("team_a"), F.col("team_b")
    sides = F.explode(F.array(F.struct(a.alias("team_name"), b.alias("opponent")), F.struct(b.alias("team_name"), a.alias("opponent"))))
    rows = results.select(sides.alias("side"), "winning_team").select("side.*", "winning_team")
    won = F.col("winning_team") == F.col("team_name")
    return rows.groupBy("team_name", "opponent").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(won).alias("wins"), F.count_if(~won).alias("losses")
    )


def team_strength_ratings(match_history: DataFrame, precision: float = PRECISION) -> DataFrame:
    """(team_name, matches, wins, losses, rating) for every team with a result.

    The ratings solve (2 + matches) * rating = 1 + (wins - losses) / 2 + the sum of the opponents' ratings,
    one term a result. Their mean is 0.5. In each equation the own factor exceeds the others by 2, so half
    the largest remainder bounds the error of every rating; the steps end when that is below ``precision``.
    """
    ensure_checkpoint_dir(match_history.sparkSession)
    meetings = _meetings(match_results(match_history)).checkpoint()
    teams = meetings.groupBy("team_name").agg(*[F.sum(c).alias(c) for c in ("matches", "wins", "losses")])
    # All ratings start at 0.5, which leaves half the surplus of wins as remainder.
    own = (F.col("matches") + 2).cast("double")
    state = teams.withColumn("rating", F.lit(0.5)).withColumn("remainder", (F.col("wins") - F.col("losses")) / 2)
    state = state.withColumn("direction", F.col("remainder") / own)
    while True:
        towards = state.select(F.col("team_name").alias("opponent"), F.col("direction").alias("_theirs"))
        pulls = meetings.join(towards, "opponent").groupBy("team_name").agg(F.sum(F.col("matches") * F.col("_theirs")).alias("_pull"))
        state = state.join(pulls, "team_name").withColumn("change", own * F.col("direction") - F.col("_pull")).drop("_pull").checkpoint()
        r, c = F.col("remainder"), F.col("change")
        sums = state.agg(
            F.max(F.abs(r)).alias("largest"), F.sum(F.col("direction") * c).alias("bend"),
            F.sum(r * r / own).alias("rr"), F.sum(r * c / own).alias("rc"), F.sum(c * c / own).alias("cc"),
        ).first()
        if (sums.largest or 0.0) / 2 <= precision:
            return state.select("team_name", "matches", "wins", "losses", "rating")
        step = sums.rr / sums.bend
        keep = max(0.0, sums.rr - 2 * step * sums.rc + step * step * sums.cc) / sums.rr
        state = state.select(
            "team_name", "matches", "wins", "losses",
            (F.col("rating") + step * F.col("direction")).alias("rating"),
            (r - step * c).alias("remainder"),
            ((r - step * c) / own + keep * F.col("direction")).alias("direction"),
        )
