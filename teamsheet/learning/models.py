"""Selection classifiers: rebalance, standardise, reduce, then a tree ensemble.

A fitted :class:`SelectionModel` is the chain SMOTE (fit time only) ->
population standardisation -> PCA keeping > 95% of variance -> MLlib forest or
boosted trees. Resampling happens only when fitting, never when scoring.
"""

from __future__ import annotations

import itertools
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teamsheet.functions.constants import SELECTION_FEATURES
from teamsheet.learning.boosting import DrawnTrees, DrawnTreesModel
from teamsheet.learning.neighbours import oversample_minority
from teamsheet.learning.prep import PrincipalComponents, Standardizer

SEED = 42

# Training rows per partition handed to MLlib; small training sets stay in few
# partitions so each boosting round runs few tasks.
ROWS_PER_PARTITION = 200_000


def ordered(df: DataFrame) -> DataFrame:
    """Training rows in a fixed layout: about ROWS_PER_PARTITION rows per partition, placed by a
    hash of their content and sorted within each partition.

    MLlib's bagging and subsampling draw per row in partition order, so a fixed
    layout makes a seeded fit reproducible; identical rows are interchangeable.
    """
    n = df.count()
    cols = [F.col(c) for c in df.columns]
    return df.repartition(max(1, -(-n // ROWS_PER_PARTITION)), *cols).sortWithinPartitions(*cols)
FAMILIES = ["random_forest", "gradient_boosting", "stochastic_boosting"]

# Default settings of each family when no grid search is run.
DEFAULT_PARAMS = {
    "random_forest": {"trees": 100, "max_depth": 5, "min_rows_per_leaf": 2},
    "gradient_boosting": {"trees": 100, "max_depth": 3, "learning_rate": 0.1},
    "stochastic_boosting": {
        "trees": 100,
        "max_depth": 3,
        "learning_rate": 0.1,
        "row_subsample": 0.8,
        "column_subsample": 0.8,
    },
}

PARAM_COLUMNS = ["trees", "max_depth", "min_rows_per_leaf", "learning_rate", "row_subsample", "column_subsample"]


def family_grid(family: str) -> list[dict]:
    """Every hyper-parameter point of a family (27, 27 and 108 points)."""
    if family == "random_forest":
        return [
            {"trees": t, "max_depth": d, "min_rows_per_leaf": m}
            for t, d, m in itertools.product([100, 200, 300], [5, 10, 15], [2, 5, 10])
        ]
    boost = [
        {"trees": t, "max_depth": d, "learning_rate": lr}
        for t, d, lr in itertools.product([100, 200, 300], [3, 5, 7], [0.01, 0.1, 0.2])
    ]
    if family == "gradient_boosting":
        return boost
    return [
        {**p, "row_subsample": r, "column_subsample": c}
        for p in boost
        for r, c in itertools.product([0.8, 1.0], [0.8, 1.0])
    ]


def make_classifier(family: str, params: dict, seed: int = SEED, max_bins: int = 32):
    """The MLlib estimator of a family at one grid point.

    Plain boosting is MLlib's. Stochastic boosting draws rows and features for each tree.
    """
    if family == "random_forest":
        return RandomForestClassifier(
            numTrees=params["trees"],
            maxDepth=params["max_depth"],
            minInstancesPerNode=params["min_rows_per_leaf"],
            seed=seed,
            maxBins=max_bins,
        )
    if family == "stochastic_boosting":
        return DrawnTrees(
            rounds=params["trees"],
            max_depth=params["max_depth"],
            rate=params["learning_rate"],
            row_share=params.get("row_subsample", 1.0),
            feature_share=params.get("column_subsample", 1.0),
            max_bins=max_bins,
            seed=seed,
        )
    return GBTClassifier(
        maxIter=params["trees"],
        maxDepth=params["max_depth"],
        stepSize=params["learning_rate"],
        seed=seed,
        maxBins=max_bins,
        checkpointInterval=10,
    )


@dataclass
class SelectionModel:
    family: str
    params: dict
    prep: PrincipalComponents
    model: object
    features: list[str] = field(default_factory=lambda: list(SELECTION_FEATURES))

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        family: str = "random_forest",
        params: dict | None = None,
        features: list[str] = SELECTION_FEATURES,
        oversample: bool = True,
    ) -> SelectionModel:
        """Fit on labelled rows (``name``, features, ``label``)."""
        params = params or DEFAULT_PARAMS[family]
        train = oversample_minority(rows, features=features) if oversample else rows
        train = train.checkpoint(eager=True)
        prep = PrincipalComponents.fit(train, list(features))
        design = ordered(train).select(F.col("label").cast("double").alias("label"), prep.vector().alias("features"))
        model = make_classifier(family, params).fit(design.checkpoint(eager=True))
        return cls(family, params, prep, model, list(features))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` of label 1 and ``prediction`` (1 when probability > 0.5)."""
        scored = self.model.transform(rows.withColumn("features", self.prep.vector()))
        positive = vector_to_array(F.col("probability"))[1]
        return scored.select(
            *rows.columns,
            positive.alias("probability"),
            F.when(positive > 0.5, 1.0).otherwise(0.0).alias("prediction"),
        )

    def save(self, path: str) -> None:
        """Save the fitted preparation and classifier under ``path``."""
        spark = SparkSession.getActiveSession()
        meta = {
            "family": self.family,
            "params": self.params,
            "features": self.features,
            "means": self.prep.standardizer.means,
            "sds": self.prep.standardizer.sds,
            "eigenvalues": [float(v) for v in self.prep.eigenvalues],
            "vectors": [[float(x) for x in row] for row in self.prep.vectors],
            "k": self.prep.k,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta"
        )
        if isinstance(self.model, DrawnTreesModel):
            self.model.save(f"{path}/classifier")
        else:
            self.model.write().overwrite().save(f"{path}/classifier")

    @staticmethod
    def load(path: str) -> SelectionModel:
        """Load a model saved with :meth:`save`."""
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        std = Standardizer(meta["features"], meta["means"], meta["sds"])
        prep = PrincipalComponents(std, np.array(meta["eigenvalues"]), np.array(meta["vectors"]), meta["k"])
        loader = {"random_forest": RandomForestClassificationModel, "gradient_boosting": GBTClassificationModel}.get(
            meta["family"], DrawnTreesModel
        )
        return SelectionModel(meta["family"], meta["params"], prep, loader.load(f"{path}/classifier"), meta["features"])


def accuracy(scored: DataFrame) -> float:
    row = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)


def params_text(params: dict) -> str:
    return json.dumps({k: params[k] for k in PARAM_COLUMNS if k in params}, sort_keys=True)


GRID_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType(), False),
        T.StructField("trees", T.LongType(), True),
        T.StructField("max_depth", T.LongType(), True),
        T.StructField("min_rows_per_leaf", T.LongType(), True),
        T.StructField("learning_rate", T.DoubleType(), True),
        T.StructField("row_subsample", T.DoubleType(), True),
        T.StructField("column_subsample", T.DoubleType(), True),
        T.StructField("cv_accuracy", T.DoubleType(), True),
    ]
)


def grid_row(family: str, params: dict, score: float) -> tuple:
    boosting = family != "random_forest"
    return (
        family,
        params["trees"],
        params["max_depth"],
        params.get("min_rows_per_leaf"),
        params.get("learning_rate"),
        params.get("row_subsample", 1.0) if boosting else None,
        params.get("column_subsample", 1.0) if boosting else None,
        score,
    )


class PreparedFolds:
    """Cross-validation folds with SMOTE and PCA fitted inside each training part.

    Preparation depends only on the fold, not on the grid point, so it runs
    once per fold and every grid point reuses the checkpointed designs.
    """

    def __init__(self, rows: DataFrame, folds: DataFrame, n_folds: int, features: list[str] = SELECTION_FEATURES):
        self.parts = []
        for f in range(n_folds):
            train = folds.where(F.col("fold") != f).select("name", *features, "label")
            valid = folds.where(F.col("fold") == f).select("name", *features, "label")
            bal = oversample_minority(train, features=features).checkpoint(eager=True)
            prep = PrincipalComponents.fit(bal, list(features))
            design = ordered(bal).select("label", prep.vector().alias("features")).checkpoint(eager=True)
            vdesign = valid.select("label", prep.vector().alias("features")).checkpoint(eager=True)
            self.parts.append((design, vdesign))

    def cv_accuracy(self, family: str, params: dict) -> float:
        scores = []
        for design, vdesign in self.parts:
            model = make_classifier(family, params).fit(design)
            pred = model.transform(vdesign)
            scores.append(accuracy(pred.select("label", "prediction")))
        return sum(scores) / len(scores)


def grid_search(
    spark: SparkSession,
    prepared: PreparedFolds,
    families: list[str] = FAMILIES,
    parallelism: int | None = None,
) -> DataFrame:
    """Mean cross-validated accuracy of every grid point, fitted concurrently.

    Each fit is an MLlib job on the cluster; several run at once from a
    thread pool, sized to the cluster's default parallelism.
    """
    points = [(fam, p) for fam in families for p in family_grid(fam)]
    workers = parallelism or max(1, min(16, spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        scores = list(pool.map(lambda fp: prepared.cv_accuracy(*fp), points))
    rows = [grid_row(fam, p, s) for (fam, p), s in zip(points, scores)]
    return spark.createDataFrame(rows, GRID_SCHEMA)

