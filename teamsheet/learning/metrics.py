"""Classification metrics over (label, prediction) rows, computed in one aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy_table(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: scored rows, correct rows and accuracy (null for no rows)."""
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(label) == F.col(prediction)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support for classes 0 and 1, plus accuracy and averages.

    Undefined ratios are 0. The confusion counts come from one aggregate; the
    five report rows are built from that single row.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    c = scored.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if((y == k) & (p == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if(p == k).alias(f"pred{k}") for k in (0, 1)],
        *[F.count_if(y == k).alias(f"sup{k}") for k in (0, 1)],
    )
    for k in (0, 1):
        prec = _ratio(F.col(f"tp{k}"), F.col(f"pred{k}"))
        rec = _ratio(F.col(f"tp{k}"), F.col(f"sup{k}"))
        c = c.withColumn(f"p{k}", prec).withColumn(f"r{k}", rec)
        c = c.withColumn(f"f{k}", _ratio(F.lit(2.0) * F.col(f"p{k}") * F.col(f"r{k}"), F.col(f"p{k}") + F.col(f"r{k}")))
    acc = _ratio(F.col("tp0") + F.col("tp1"), F.col("n"))

    def weighted(m: str) -> Column:
        return _ratio(F.col(f"{m}0") * F.col("sup0") + F.col(f"{m}1") * F.col("sup1"), F.col("sup0") + F.col("sup1"))

    def row(name: str, prec: Column, rec: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class_label"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("sup0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("sup1")),
        row("accuracy", null, null, acc, F.col("n")),
        row(
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2,
            F.col("n"),
        ),
        row("weighted avg", weighted("p"), weighted("r"), weighted("f"), F.col("n")),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


def stand_in_predictions(training: DataFrame) -> DataFrame:
    """A fixed rule in place of a model: predict selected when power + offence + defence > 240."""
    cols = ["power", "offensive_skill", "defensive_skill", "selected"]
    rows = training.where(" AND ".join(f"{c} IS NOT NULL" for c in cols))
    return rows.select(
        F.col("selected").cast("double").alias("label"),
        F.when(F.col("power") + F.col("offensive_skill") + F.col("defensive_skill") > 240, 1.0)
        .otherwise(0.0)
        .alias("prediction"),
    )


_STAND_IN_CTE = """
WITH s AS (
  SELECT selected::DOUBLE AS y,
         CASE WHEN power + offensive_skill + defensive_skill > 240 THEN 1.0 ELSE 0.0 END AS p
  FROM training
  WHERE power IS NOT NULL AND offensive_skill IS NOT NULL AND defensive_skill IS NOT NULL AND selected IS NOT NULL)
"""

HOLDOUT_ACCURACY_SQL = (
    _STAND_IN_CTE
    + """
SELECT count(*) AS rows, count(*) FILTER (WHERE y = p) AS correct,
       (count(*) FILTER (WHERE y = p))::DOUBLE / nullif(count(*), 0) AS accuracy
FROM s
"""
)

CLASSIFICATION_REPORT_SQL = (
    _STAND_IN_CTE
    + """,
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE y = 0 AND p = 0) AS tp0, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp1,
         count(*) FILTER (WHERE p = 0) AS pred0, count(*) FILTER (WHERE p = 1) AS pred1,
         count(*) FILTER (WHERE y = 0) AS sup0, count(*) FILTER (WHERE y = 1) AS sup1
  FROM s),
m AS (
  SELECT *, coalesce(tp0 / nullif(pred0, 0), 0) AS p0, coalesce(tp0 / nullif(sup0, 0), 0) AS r0,
         coalesce(tp1 / nullif(pred1, 0), 0) AS p1, coalesce(tp1 / nullif(sup1, 0), 0) AS r1
  FROM c),
f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1
  FROM m)
SELECT '0' AS class_label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, sup0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, sup1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp0 + tp1) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * sup0 + p1 * sup1) / nullif(sup0 + sup1, 0), 0),
  coalesce((r0 * sup0 + r1 * sup1) / nullif(sup0 + sup1, 0), 0),
  coalesce((f0 * sup0 + f1 * sup1) / nullif(sup0 + sup1, 0), 0), n FROM f
"""
)
