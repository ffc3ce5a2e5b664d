"""How far the distribution of each feature has moved between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamsheet.functions.ranking import distributed_running_sums

SIDES = ["training", "scoring"]


def feature_drift(training: DataFrame, scoring: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: rows and mean on both sides, and the distance between the distributions.

    The distance is the largest difference, over all numbers x, between the shares of values at most x: 0 for equal
    distributions, 1 for separate ones, null if a side has no values. Nulls and NaN are skipped.

    Both sides are reduced to one histogram of distinct values with a count for each side, so every value is
    read once. The running sums over it are computed in ranges of values, not in one task for each feature.
    """

    def values(rows: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))
        return rows.select(F.inline(pairs)).select("*", *(F.lit(int(s == side)).alias(s) for s in SIDES))

    both = values(training, "training").union(values(scoring, "scoring")).where("value IS NOT NULL AND NOT isnan(value)")
    histogram = both.groupBy("feature", "value").agg(*(F.sum(s).alias(s) for s in SIDES)).checkpoint()
    totals = histogram.groupBy("feature").agg(
        *(F.sum(s).alias(f"{s}_rows") for s in SIDES), *(F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in SIDES)
    )
    shares = distributed_running_sums(histogram, ["feature"], "value", SIDES).join(totals, "feature")
    apart = F.abs(F.try_divide(F.col("training"), F.col("training_rows")) - F.try_divide(F.col("scoring"), F.col("scoring_rows")))
    distances = shares.groupBy("feature").agg(F.max(apart).alias("distance"))
    names = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", *(F.coalesce(f"{s}_rows", F.lit(0)).cast("bigint").alias(f"{s}_rows") for s in SIDES), *(f"{s}_mean" for s in SIDES), "distance"
    )
