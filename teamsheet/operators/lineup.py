"""Line-ups: ranking eligible players per team and summarising the chosen squad.

Ranking uses ``row_number() <= k`` over a per-team window; Spark plans it
with a group limit that keeps only the best ``k`` rows per team in each
task before the shuffle, so even a team with a huge roster sends at most
``k`` rows per task onward. The requested dates are joined to the ranked rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamsheet.functions.constants import SQUAD_SIZE
from teamsheet.functions.scores import total_performance_score
from teamsheet.operators.eligibility import ELIGIBLE_CTE, eligible_rows
from teamsheet.operators.fixtures import REQUEST_KEY, valid_requests
from teamsheet.sources.schemas import SKILLS

# Tie-breaks after score and name, so a line-up never depends on row order.
_TIE_BREAKS = ["position", *SKILLS]


def best_of_requests(rows: DataFrame, valid: DataFrame, score: Column, size: int = SQUAD_SIZE) -> DataFrame:
    """The ``size`` best rows of each request's team by descending score, ties by name."""
    order = [score.desc_nulls_last(), F.col("name").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in _TIE_BREAKS if c in rows.columns]
    w = Window.partitionBy("team_name").orderBy(*order)
    ranked = rows.withColumn("lineup_rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("lineup_rank") <= size).join(valid.select(*REQUEST_KEY), "team_name")


def rule_lineup(
    requests: DataFrame,
    roster: DataFrame,
    substitutes: DataFrame,
    warmups: DataFrame,
    appearances: DataFrame,
    size: int = SQUAD_SIZE,
) -> DataFrame:
    """Best ``size`` eligible players per valid request by total performance score."""
    valid = valid_requests(requests, appearances)
    eligible = eligible_rows(valid, roster, substitutes, warmups).withColumn(
        "total_performance_score", total_performance_score()
    )
    ranked = best_of_requests(eligible, valid, F.col("total_performance_score"), size)
    return ranked.select(*REQUEST_KEY, "lineup_rank", "name", *SKILLS, "total_performance_score")


def squad_profile_of(lineup: DataFrame, valid: DataFrame) -> DataFrame:
    """Size and skill means of each request's line-up; empty line-ups still get a row."""
    stats = lineup.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("offensive_skill").alias("avg_offensive_skill"),
        F.avg("defensive_skill").alias("avg_defensive_skill"),
        F.avg("speed").alias("avg_speed"),
        F.avg("stamina").alias("avg_stamina"),
        F.max("power").alias("max_power"),
    )
    return valid.join(stats, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        F.coalesce(F.col("players"), F.lit(0)).cast("bigint").alias("players"),
        "avg_offensive_skill",
        "avg_defensive_skill",
        "avg_speed",
        "avg_stamina",
        "max_power",
    )


def squad_profile(
    requests: DataFrame, roster: DataFrame, substitutes: DataFrame, warmups: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Per valid request: line-up size, mean offence/defence/speed/stamina and top power."""
    lineup = rule_lineup(requests, roster, substitutes, warmups, appearances)
    return squad_profile_of(lineup, valid_requests(requests, appearances))


def scale_lineup_scores(lineup: DataFrame, score: str = "total_performance_score") -> DataFrame:
    """Min-max scale a score within each request's line-up; 0 when all scores are equal."""
    w = Window.partitionBy(*REQUEST_KEY)
    lo, hi = F.min(score).over(w), F.max(score).over(w)
    return lineup.withColumn("scaled_score", F.coalesce(F.try_divide(F.col(score) - lo, hi - lo), F.lit(0.0)))


def lineup_score_scaling(
    requests: DataFrame, roster: DataFrame, substitutes: DataFrame, warmups: DataFrame, appearances: DataFrame
) -> DataFrame:
    lineup = rule_lineup(requests, roster, substitutes, warmups, appearances)
    return scale_lineup_scores(lineup).select(
        *REQUEST_KEY, "lineup_rank", "name", "total_performance_score", "scaled_score"
    )


def box_plot_stats(scored: DataFrame, keys: list[str], score: str) -> DataFrame:
    """Exact quartiles, 1.5 x IQR whiskers and outlier counts of ``score`` per group.

    Rows are first reduced to a histogram of (group, score, count), combined
    map-side, so a group never travels whole: the ranking windows run over
    distinct score values only. Quantiles interpolate linearly at position
    p(n - 1) of the sorted scores.
    """
    hist = scored.groupBy(*keys, score).agg(F.count(F.lit(1)).alias("_cnt"))
    w_run = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (
        hist.withColumn("_end", F.sum("_cnt").over(w_run))
        .withColumn("_start", F.col("_end") - F.col("_cnt"))
        .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*keys)))
    )

    def value_at(index: Column) -> Column:
        return F.max(F.when((F.col("_start") <= index) & (index < F.col("_end")), F.col(score)))

    aggs = [F.first("_n").alias("players")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("_n") - 1).cast("double") * F.lit(p)
        aggs += [
            value_at(F.floor(pos)).alias(f"_{name}_lo"),
            value_at(F.ceil(pos)).alias(f"_{name}_hi"),
            F.first(pos - F.floor(pos)).alias(f"_{name}_frac"),
        ]
    quart = hist.groupBy(*keys).agg(*aggs)
    for name in ("q1", "median", "q3"):
        lo, hi, frac = (F.col(f"_{name}_{s}") for s in ("lo", "hi", "frac"))
        quart = quart.withColumn(name, (lo + (hi - lo) * frac).cast("double"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")).select(
        *keys, "players", "q1", "median", "q3", "iqr"
    )
    low_limit = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high_limit = F.col("q3") + F.lit(1.5) * F.col("iqr")
    s = F.col(score)
    whiskers = (
        hist.join(quart, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.min(F.when(s >= low_limit, s)).cast("double").alias("lower_whisker"),
            F.max(F.when(s <= high_limit, s)).cast("double").alias("upper_whisker"),
            F.sum(F.when((s < low_limit) | (s > high_limit), F.col("_cnt")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias("outliers"),
        )
    )
    return quart.join(whiskers, keys, "inner").select(
        *keys, "players", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def score_distribution(
    requests: DataFrame, roster: DataFrame, substitutes: DataFrame, warmups: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Box-plot statistics of every valid request's eligible-player scores."""
    valid = valid_requests(requests, appearances)
    eligible = eligible_rows(valid, roster, substitutes, warmups).withColumn(
        "total_performance_score", total_performance_score()
    )
    stats = box_plot_stats(eligible, ["team_name"], "total_performance_score")
    return valid.select(*REQUEST_KEY).join(stats, "team_name")


# Relative rank error of the approximate quartiles: 1 / accuracy of the sketch.
QUARTILE_ACCURACY = 10_000


def score_quartiles_approximate(roster: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Approximate score quartiles per team from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per team and merges partial
    summaries across tasks, so no team's rows are gathered in one place. Each
    returned value is a real score whose rank is within ``rows / accuracy`` of
    the exact rank.
    """
    q = F.percentile_approx(total_performance_score(), [0.25, 0.5, 0.75], accuracy)
    return (
        roster.groupBy("team_name")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "team_name",
            "rows",
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
        )
    )


_SCORE_SQL = "(coalesce(power, 0) + coalesce(speed, 0) + coalesce(stamina, 0) + coalesce(agility, 0))::DOUBLE"

LINEUP_CTE = (
    ELIGIBLE_CTE
    + f""",
scored AS (SELECT *, {_SCORE_SQL} AS total_performance_score FROM eligible),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_name, match_date
      ORDER BY total_performance_score DESC NULLS LAST, name ASC NULLS LAST, position ASC NULLS LAST,
               power ASC NULLS LAST, speed ASC NULLS LAST, stamina ASC NULLS LAST, agility ASC NULLS LAST,
               defensive_skill ASC NULLS LAST, offensive_skill ASC NULLS LAST)::BIGINT AS lineup_rank
  FROM scored),
lineup AS (SELECT * FROM ranked WHERE lineup_rank <= 11)
"""
)

RULE_LINEUP_SQL = (
    LINEUP_CTE
    + """
SELECT team_name, match_date, lineup_rank, name, power, speed, stamina, agility, defensive_skill,
       offensive_skill, total_performance_score
FROM lineup
"""
)

SQUAD_PROFILE_CTE = (
    LINEUP_CTE
    + """,
profile AS (
  SELECT v.team_name, v.match_date, count(l.name)::BIGINT AS players,
         avg(l.offensive_skill)::DOUBLE AS avg_offensive_skill,
         avg(l.defensive_skill)::DOUBLE AS avg_defensive_skill,
         avg(l.speed)::DOUBLE AS avg_speed, avg(l.stamina)::DOUBLE AS avg_stamina,
         max(l.power) AS max_power
  FROM valid v LEFT JOIN lineup l ON v.team_name = l.team_name AND v.match_date = l.match_date
  GROUP BY v.team_name, v.match_date)
"""
)

SQUAD_PROFILE_SQL = SQUAD_PROFILE_CTE + "SELECT * FROM profile\n"

LINEUP_SCORE_SCALING_SQL = (
    LINEUP_CTE
    + """
SELECT team_name, match_date, lineup_rank, name, total_performance_score,
       coalesce((total_performance_score - min(total_performance_score) OVER w)
         / nullif(max(total_performance_score) OVER w - min(total_performance_score) OVER w, 0), 0)::DOUBLE
         AS scaled_score
FROM lineup
WINDOW w AS (PARTITION BY team_name, match_date)
"""
)

SCORE_DISTRIBUTION_SQL = (
    ELIGIBLE_CTE
    + f""",
scored AS (SELECT team_name, match_date, {_SCORE_SQL} AS s FROM eligible),
q AS (
  SELECT team_name, match_date, count(*) AS players,
         quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.5) AS median, quantile_cont(s, 0.75) AS q3
  FROM scored GROUP BY team_name, match_date)
SELECT q.team_name, q.match_date, q.players, q.q1, q.median, q.q3, (q.q3 - q.q1) AS iqr,
       min(CASE WHEN s.s >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.s END)::DOUBLE AS lower_whisker,
       max(CASE WHEN s.s <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.s END)::DOUBLE AS upper_whisker,
       count(CASE WHEN s.s < q.q1 - 1.5 * (q.q3 - q.q1) OR s.s > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END)::BIGINT
         AS outliers
FROM q JOIN scored s ON q.team_name = s.team_name AND q.match_date = s.match_date
GROUP BY q.team_name, q.match_date, q.players, q.q1, q.median, q.q3
"""
)
