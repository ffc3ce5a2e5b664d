"""Sampling, neighbours, SMOTE, PCA, metrics and models on small invented rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from teamsheet.functions.constants import SELECTION_FEATURES as FEATURES
from teamsheet.learning import metrics, models, neighbours, sampling
from teamsheet.learning.prep import PrincipalComponents, Standardizer

SCHEMA = "name string, " + ", ".join(f"{f} double" for f in FEATURES) + ", label double"


def _rows(spark, n_pos=12, n_neg=30, copies=4, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_pos + n_neg):
        label = 1.0 if i < n_pos else 0.0
        x = rng.integers(1, 20, size=len(FEATURES)).astype(float) + (8.0 if label else 0.0)
        rows.append((f"p{i}", *x.tolist(), label))
    # Exact repeats of one minority row.
    rows += [rows[0]] * copies
    return spark.createDataFrame(rows, SCHEMA)


def test_copy_numbers_cover_each_group(spark):
    df = spark.createDataFrame([("a",)] * 9000 + [("b",)] * 3, "v string")
    got = sampling.with_copy_numbers(df).groupBy("v").agg(F.count("*").alias("n"), F.min("copy_no").alias("lo"),
                                                          F.max("copy_no").alias("hi"),
                                                          F.countDistinct("copy_no").alias("d")).collect()
    assert {r.v: (r.n, r.lo, r.hi, r.d) for r in got} == {"a": (9000, 1, 9000, 9000), "b": (3, 1, 3, 3)}


def test_folds_balanced_and_stable(spark):
    rows = _rows(spark)
    a = sampling.stratified_folds(rows)
    b = sampling.stratified_folds(rows.repartition(5))
    key = ["name", "label", "fold"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    sizes = a.groupBy("label", "fold").count().collect()
    for lab in (0.0, 1.0):
        s = [r["count"] for r in sizes if r.label == lab]
        assert max(s) - min(s) <= 1
    shuffled = sampling.shuffled_folds(rows).groupBy("fold").count().collect()
    assert max(r["count"] for r in shuffled) - min(r["count"] for r in shuffled) <= 1


def test_holdout_and_undersample_sizes(spark):
    rows = _rows(spark)
    n = rows.count()
    assert sampling.holdout_split(rows).where("is_test").count() == int(np.ceil(0.2 * n))
    under = sampling.random_undersample(rows).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in under} == {1.0: 16, 0.0: 16}


def _brute_force(pdf, k):
    x = pdf[FEATURES].to_numpy(float)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    return sorted(tuple(np.round(np.sort(r)[:k], 9)) for r in d)


@pytest.mark.parametrize("approximation", [1.0, 2.0])
def test_neighbours_exact_or_bounded(spark, approximation):
    rows = _rows(spark, n_pos=40, n_neg=60, copies=7)
    nb, minority, k = neighbours.minority_neighbours(rows, approximation=approximation)
    got = nb.toPandas()
    assert minority == 1.0 and k == 5
    exact = _brute_force(rows.where("label = 1").toPandas(), k)
    found = sorted(tuple(np.round(g.sort_values("neighbour_rank")["distance"].to_numpy(), 9))
                   for _, g in got.groupby("rid"))
    if approximation == 1.0:
        assert found == exact
    else:
        assert len(found) == len(exact)
        assert all(f[-1] <= 2 * e[-1] + 1e-9 for f, e in zip(sorted(found, key=lambda t: t[-1]),
                                                             sorted(exact, key=lambda t: t[-1])))


def test_neighbours_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(5)
    x = np.unique(np.concatenate([rng.integers(0, 40, (500, 3)), rng.integers(0, 6, (100, 3)), [[900, 900, 900]]]), axis=0).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist(), 4) for i, v in enumerate(x)], "vid long, vec array<double>, needed long")
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    exact = {(i, int(j), rank) for i, row in enumerate(d) for rank, j in enumerate(np.argsort(row, kind="stable")[:4], 1)}
    assert {(r.vid, r.nb_vid, r.nb_rank) for r in neighbours.distinct_vector_neighbours(vectors, 4, 3).collect()} == exact
    near = {(r.vid, r.nb_rank): r.distance for r in neighbours.distinct_vector_neighbours(vectors, 4, 3, approximation=2.0).collect()}
    assert len(near) == len(exact) and all(near[i, 4] <= 2 * np.sort(d[i])[3] for i in range(len(x)))
    assert sum(near[i, k] <= np.sort(d[i])[3] for i in range(len(x)) for k in range(1, 5)) >= 0.9 * len(near)


def test_smote_balances_and_interpolates(spark):
    rows = _rows(spark)
    out = neighbours.oversample_minority(rows).toPandas()
    counts = out.groupby("label").size().to_dict()
    assert counts[0.0] == counts[1.0]
    minority = rows.where("label = 1").toPandas()[FEATURES].to_numpy(float)
    synth = out[out.is_synthetic][FEATURES].to_numpy(float)
    lo, hi = minority.min(0), minority.max(0)
    assert ((synth >= lo - 1e-9) & (synth <= hi + 1e-9)).all()


def test_smote_rejects_single_minority_row(spark):
    rows = _rows(spark, n_pos=1, n_neg=5, copies=0)
    with pytest.raises(neighbours.TooFewMinorityRows):
        neighbours.oversample_minority(rows)


def test_standardisation_and_pca_properties(spark):
    rows = _rows(spark, n_pos=30, n_neg=50)
    z = rows.select(*Standardizer.fit(rows, FEATURES).columns()).toPandas().to_numpy()
    assert np.allclose(z.mean(0), 0, atol=1e-9) and np.allclose(z.var(0), 1, atol=1e-9)
    pc = PrincipalComponents.fit(rows, FEATURES)
    ratios = pc.ratios
    assert np.cumsum(ratios)[pc.k - 1] > 0.95 and (pc.k == 1 or np.cumsum(ratios)[pc.k - 2] <= 0.95)
    proj = np.array(rows.select(pc.projection().alias("c")).toPandas()["c"].tolist())
    assert np.allclose(proj.var(0), pc.eigenvalues[: pc.k], rtol=1e-6)
    cov = np.cov(proj.T, bias=True)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-6)


def test_classification_report_by_hand(spark):
    pairs = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 0.0)] * 4 + [(0.0, 1.0)] * 2
    df = spark.createDataFrame(pairs, "label double, prediction double")
    got = {r.class_label: r for r in metrics.classification_report(df).collect()}
    assert got["1"].precision == pytest.approx(3 / 5) and got["1"].recall == pytest.approx(3 / 4)
    assert got["0"].support == 6 and got["accuracy"].f1 == pytest.approx(0.7)
    assert got["accuracy"].precision is None
    empty = spark.createDataFrame([(1.0, 1.0)], "label double, prediction double")
    assert {r.class_label: r.f1 for r in metrics.classification_report(empty).collect()}["0"] == 0.0


def test_forest_beats_majority_on_learnable_label(spark):
    rows = _rows(spark, n_pos=40, n_neg=80, copies=0)
    folds = sampling.stratified_folds(rows)
    train = folds.where("fold != 4").select("name", *FEATURES, "label")
    hold = folds.where("fold = 4").select("name", *FEATURES, "label")
    model = models.SelectionModel.fit(train, "random_forest", {"trees": 10, "max_depth": 4, "min_rows_per_leaf": 2})
    scored = model.score(hold)
    probs = [r.probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert models.accuracy(scored) > 80 / 120


def test_grid_sizes():
    assert [len(models.family_grid(f)) for f in models.FAMILIES] == [27, 27, 108]


def test_grid_leaderboard_and_scoring_paths(spark, monkeypatch):
    """The grid-search path end to end, with one small point per family to keep the test short."""
    import os

    from teamsheet.plans import learning as learning_jobs
    from teamsheet.plans import selection
    from tests.conftest import data_root

    small = {
        "random_forest": [{"trees": 5, "max_depth": 3, "min_rows_per_leaf": 2}],
        "gradient_boosting": [{"trees": 3, "max_depth": 2, "learning_rate": 0.1}],
        "stochastic_boosting": [{"trees": 3, "max_depth": 2, "learning_rate": 0.1, "row_subsample": 0.8,
                                 "column_subsample": 0.8}],
    }
    monkeypatch.setattr(models, "family_grid", lambda family: small[family])
    base = os.path.join(data_root(), "sf0.001")
    grid = learning_jobs.selection_grid_search(spark, base).collect()
    assert len(grid) == 3 and all(0.0 <= r.cv_accuracy <= 1.0 for r in grid)
    assert [r.row_subsample for r in grid] == [None, 1.0, 0.8]
    board = learning_jobs.model_family_leaderboard(spark, base).collect()
    assert sum(r.chosen for r in board) == 1
    chosen = [r for r in board if r.chosen][0]
    assert 0.0 <= chosen.holdout_accuracy <= 1.0
    report = {r.class_label: r for r in learning_jobs.selection_model_evaluation(spark, base).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    scores = selection.eligible_player_scoring(spark, base).collect()
    assert scores and all(0.0 <= r.selection_probability <= 1.0 for r in scores)
