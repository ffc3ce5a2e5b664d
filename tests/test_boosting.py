"""Boosted trees with drawn rows and features, on made-up rows."""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.functions import array_to_vector

from teamsheet.learning.boosting import DrawnTrees, DrawnTreesModel
from teamsheet.learning.models import DEFAULT_PARAMS, make_classifier


def test_every_tree_keeps_to_its_features_and_the_model_learns(spark, scratch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 6))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    rows = spark.createDataFrame([(float(k), v.tolist()) for k, v in zip(y, x)], "label double, features array<double>")
    rows = rows.withColumn("features", array_to_vector("features")).coalesce(2).checkpoint()
    settings = make_classifier("stochastic_boosting", DEFAULT_PARAMS["stochastic_boosting"] | {"trees": 25, "learning_rate": 0.3})
    assert isinstance(settings, DrawnTrees)
    model = settings.fit(rows)
    assert len(model.trees) == 25 and len({tuple(t.features) for t in model.trees}) > 3
    for tree in model.trees:
        used = {int(i) for i in re.findall(r"x\[(\d+)\]", tree.value)}
        assert len(tree.features) <= 0.8 * 6 and used and used <= set(tree.features)
    scored = model.transform(rows)
    assert scored.columns == ["label", "features", "probability", "prediction"]
    assert scored.where("label = prediction").count() >= 0.9 * len(y)
    assert settings.fit(rows).trees == model.trees
    model.save(f"{scratch}/m")
    assert DrawnTreesModel.load(f"{scratch}/m") == model


def test_one_class_is_learned_as_certain(spark):
    rows = spark.createDataFrame([(1.0, [float(i)]) for i in range(5)], "label double, features array<double>")
    model = DrawnTrees(rounds=2).fit(rows.withColumn("features", array_to_vector("features")).checkpoint())
    assert model.transform(rows.withColumn("features", array_to_vector("features"))).where("prediction = 1").count() == 5


def test_a_level_of_a_tree_costs_one_job(spark):
    rng = np.random.default_rng(3)
    made_up = [(float(v[0] * v[1] > 0), v.tolist()) for v in rng.normal(size=(400, 5))]
    rows = spark.createDataFrame(made_up, "label double, features array<double>")
    rows = rows.withColumn("features", array_to_vector("features")).coalesce(2).checkpoint()
    context = spark.sparkContext
    context.setJobGroup("drawn-trees", "fit")
    try:
        DrawnTrees(rounds=12, max_depth=3).fit(rows)
        jobs = len(context.statusTracker().getJobIdsForGroup("drawn-trees"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 12 <= jobs <= 12 * 3 + 6
