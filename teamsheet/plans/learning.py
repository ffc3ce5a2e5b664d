"""Learning jobs: sampling, preparation, selection models, tuning and model-based selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teamsheet.functions.constants import SELECTION_FEATURES
from teamsheet.learning import metrics, models, neighbours, sampling
from teamsheet.learning.prep import PrincipalComponents, Standardizer
from teamsheet.operators import features
from teamsheet.sources.tables import Tables

HOLDOUT_FOLD = 4


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir, verify=True)


def stored_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with all eight stored features present."""
    return sampling.feature_rows(_tables(spark, base_dir).training)


def selection_rows(t: Tables) -> DataFrame:
    """Rows of the selection training table with all eight features present."""
    table = features.selection_training_table(t.training, t.appearances, t.coach_overrides)
    present = " AND ".join(f"{c} IS NOT NULL" for c in SELECTION_FEATURES)
    return table.where(present).where(F.col("label").isNotNull())


class TooFewTrainingRows(ValueError):
    """The training table can't support a selection model."""


def selection_training(t: Tables) -> DataFrame:
    """The rows a selection model learns from. Raises if there are fewer than 10, or fewer than 2 of a class."""
    found = {r["selected"]: r["count"] for r in t.training.groupBy("selected").count().collect()}
    if sum(found.values()) < 10 or min(found.get(0, 0), found.get(1, 0)) < 2:
        raise TooFewTrainingRows(f"a selection model needs 10 training rows and 2 of each class; rows by class: {found}")
    return selection_rows(t)


def _double_features(df: DataFrame) -> DataFrame:
    return df.select("name", *[F.col(f).cast("double").alias(f) for f in SELECTION_FEATURES], "label")


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    folds = sampling.stratified_folds(stored_feature_rows(spark, base_dir))
    return folds.select("name", "label", "fold", (F.col("fold") == HOLDOUT_FOLD).alias("is_holdout"))


def shuffled_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.shuffled_folds(stored_feature_rows(spark, base_dir)).select("name", "label", "fold")


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.holdout_split(stored_feature_rows(spark, base_dir)).select("name", "label", "is_test")


def random_undersampling(spark: SparkSession, base_dir: str) -> DataFrame:
    return _double_features(sampling.random_undersample(stored_feature_rows(spark, base_dir)))


def minority_nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    nb, _, _ = neighbours.minority_neighbours(stored_feature_rows(spark, base_dir))
    return nb.select("name", "neighbour_rank", "neighbour_name", "distance")


_OVERSAMPLED = ["name", *SELECTION_FEATURES, "label", "is_synthetic"]


def minority_oversampling(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbours.oversample_minority(stored_feature_rows(spark, base_dir)).select(*_OVERSAMPLED)


def approximate_minority_oversampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMOTE with 2-approximate neighbours: fewer search rounds for large minority classes."""
    rows = stored_feature_rows(spark, base_dir)
    return neighbours.oversample_minority(rows, approximation=2.0, salt="smote_approx").select(*_OVERSAMPLED)


def feature_standardization(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = stored_feature_rows(spark, base_dir)
    std = Standardizer.fit(rows, SELECTION_FEATURES)
    return rows.select("name", "label", *std.columns())


PCA_SCHEMA = T.StructType(
    [
        T.StructField("component", T.LongType(), False),
        T.StructField("explained_variance_ratio", T.DoubleType(), False),
        T.StructField("cumulative_ratio", T.DoubleType(), False),
    ]
)


def pca_by_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    pc = PrincipalComponents.fit(stored_feature_rows(spark, base_dir), SELECTION_FEATURES)
    return spark.createDataFrame(pc.summary_rows(), PCA_SCHEMA)


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = stored_feature_rows(spark, base_dir)
    pc = PrincipalComponents.fit(rows, SELECTION_FEATURES)
    return rows.select("name", "label", pc.projection().alias("components"))


def _holdout_parts(t: Tables) -> tuple[DataFrame, DataFrame]:
    folds = sampling.stratified_folds(selection_training(t)).checkpoint(eager=True)
    cols = ["name", *SELECTION_FEATURES, "label"]
    train = folds.where(F.col("fold") != HOLDOUT_FOLD).select(*cols)
    holdout = folds.where(F.col("fold") == HOLDOUT_FOLD).select(*cols)
    return train, holdout


def _family_holdout(spark: SparkSession, base_dir: str, family: str) -> DataFrame:
    train, holdout = _holdout_parts(_tables(spark, base_dir))
    model = models.SelectionModel.fit(train, family)
    return model.score(holdout).select("name", "label", "probability", "prediction")


def random_forest_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return _family_holdout(spark, base_dir, "random_forest")


def boosted_trees_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return _family_holdout(spark, base_dir, "gradient_boosting")


def subsampled_boosting_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return _family_holdout(spark, base_dir, "stochastic_boosting")


def _grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full grid search over the non-holdout rows."""
    train, _ = _holdout_parts(_tables(spark, base_dir))
    folds = sampling.stratified_folds(train, k=3, salt="cv_folds").checkpoint(eager=True)
    prepared = models.PreparedFolds(train, folds, 3)
    return models.grid_search(spark, prepared).checkpoint(eager=True)


def selection_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return _grid(spark, base_dir)


LEADERBOARD_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType(), False),
        T.StructField("family_order", T.LongType(), False),
        T.StructField("cv_accuracy", T.DoubleType(), True),
        T.StructField("best_params", T.StringType(), True),
        T.StructField("chosen", T.BooleanType(), False),
        T.StructField("holdout_accuracy", T.DoubleType(), True),
    ]
)


def leaderboard_choice(spark: SparkSession, base_dir: str) -> tuple[list[tuple], str, dict]:
    """Best point per family from the grid; the winner is the best family, ties to the earlier one."""
    grid = _grid(spark, base_dir).collect()
    best = {}
    for fam in models.FAMILIES:
        points = [r for r in grid if r["family"] == fam]
        order = {models.params_text(p): i for i, p in enumerate(models.family_grid(fam))}

        def params_of(r):
            return {k: r[k] for k in models.PARAM_COLUMNS if r[k] is not None}

        top = max(points, key=lambda r: (r["cv_accuracy"], -order.get(models.params_text(params_of(r)), 0)))
        best[fam] = (top["cv_accuracy"], params_of(top))
    scores = [best[f][0] for f in models.FAMILIES]
    if max(scores) <= 0:
        chosen = models.FAMILIES[0]
    else:
        chosen = models.FAMILIES[scores.index(max(scores))]
    rows = [(f, i + 1, best[f][0], models.params_text(best[f][1])) for i, f in enumerate(models.FAMILIES)]
    return rows, chosen, best[chosen][1]


def model_family_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, chosen, params = leaderboard_choice(spark, base_dir)
    train, holdout = _holdout_parts(_tables(spark, base_dir))
    model = models.SelectionModel.fit(train, chosen, params)
    acc = models.accuracy(model.score(holdout))
    out = [(f, o, cv, bp, f == chosen, acc if f == chosen else None) for f, o, cv, bp in rows]
    return spark.createDataFrame(out, LEADERBOARD_SCHEMA)


def selection_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification report of the leaderboard winner on the stratified holdout."""
    _, chosen, params = leaderboard_choice(spark, base_dir)
    train, holdout = _holdout_parts(_tables(spark, base_dir))
    model = models.SelectionModel.fit(train, chosen, params)
    return metrics.classification_report(model.score(holdout))
