"""Eligibility, line-ups, bands, plans and slots on small invented tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from teamsheet.functions.hashing import key_hash
from teamsheet.operators import eligibility, features, fixtures, lineup, tactics
from teamsheet.sources import schemas
from tests.helpers import D1, D2, appearance, appearances, frame, names, player, roster


def _requests(spark, rows):
    return frame(spark, schemas.REQUESTS, rows)


def test_hash_matches_portable_spelling(spark):
    got = spark.range(1).select(key_hash("slot", F.lit(7)).alias("h")).first()["h"]
    assert got == 1262748884


def test_eligibility_exact_names_and_repeats(spark):
    ros = roster(spark, [player("A", "Ann"), player("A", "Ann"), player("A", "Bob"), player("A", "Cy "),
                         player("A", "dee"), player("B", "Ann")])
    subs = names(spark, schemas.SUBSTITUTES, ["Ann", "Ann", "Bob", "Cy", "Dee", None])
    warm = names(spark, schemas.WARMUPS, ["Ann", "Bob", "Bob", "Cy", "Dee"])
    app = appearances(spark, [appearance("Ann", "A"), appearance("Ann", "B")])
    req = _requests(spark, [("A", D1, "B"), ("A", D1, "B"), ("A", D2, "B")])
    got = eligibility.eligible_players(req, ros, subs, warm, app).select("name", "match_date").collect()
    # Repeated roster rows stay, repeats on the lists add nothing, D2 has no fixture.
    assert sorted((r.name, r.match_date) for r in got) == [("Ann", D1), ("Ann", D1), ("Bob", D1)]
    out = eligibility.ineligible_players(req, ros, subs, warm, app).collect()
    assert sorted(r.name for r in out) == ["Cy ", "dee"]
    assert all(r.missing_substitute or r.missing_warmup for r in out)


def test_validation_rejects_unknown_fixture(spark):
    app = appearances(spark, [appearance("Ann", "A")])
    req = _requests(spark, [("A", D1, None), ("A", D2, None), ("a", D1, None)])
    got = {(r.team_name, r.match_date): (r.fixture_rows, r.accepted, r.reason)
           for r in fixtures.validate_requests(req, app).collect()}
    assert got == {("A", D1): (1, True, None), ("A", D2): (0, False, "no_fixture"), ("a", D1): (0, False, "no_fixture")}


def _lineup(spark, players):
    ros = roster(spark, players)
    listed = [p[1] for p in players]
    subs = names(spark, schemas.SUBSTITUTES, listed)
    warm = names(spark, schemas.WARMUPS, listed)
    app = appearances(spark, [appearance("x", "A")])
    req = _requests(spark, [("A", D1, None)])
    return lineup.rule_lineup(req, ros, subs, warm, app)


def test_top_eleven_sizes_and_tie_at_cut(spark):
    for n in (0, 10, 11, 12):
        players = [player("A", f"P{i:02d}", power=50 + i) for i in range(n)]
        assert _lineup(spark, players).count() == min(n, 11)
    # Twelve equal scores: the tie at the cut is broken by name.
    players = [player("A", f"P{i:02d}") for i in range(12)]
    got = [r.name for r in _lineup(spark, players).orderBy("lineup_rank").collect()]
    assert got == [f"P{i:02d}" for i in range(11)]


def test_null_skill_counts_as_zero(spark):
    got = _lineup(spark, [player("A", "N", power=None)]).first()
    assert got.total_performance_score == 210.0


def test_scalar_scores_zero_stamina_and_null(spark):
    ros = roster(spark, [player("A", "Z", stamina=0), player("A", "Q", defence=None)])
    got = {r.name: r for r in features.player_scalar_scores(ros).collect()}
    assert got["Z"].offensive_stamina_ratio is None
    assert got["Q"].anti_action is None
    assert got["Z"].total_performance_score == 210.0


def test_bands_boundaries(spark):
    rows = spark.createDataFrame(
        [(80.0, 80.0, 80.0, 70.0), (80.5, 69.9, 81.0, 60.0), (70.0, 70.0, 79.0, 69.0), (None, None, None, None)],
        "o double, d double, s double, st double",
    )
    got = rows.select(*tactics.tactic_bands(F.col("o"), F.col("d"), F.col("s"), F.col("st"))).collect()
    assert [tuple(r) for r in got] == [
        ("Medium", "Balanced", "Normal"),
        ("High", "Passive", "Fast"),
        ("Medium", "Balanced", "Slow"),
        ("Medium", "Balanced", "Normal"),
    ]


def _history(spark, team, wins, total, plan=("Medium", "Balanced", "Normal")):
    rows = []
    for i in range(total):
        winner = team if i < wins else ("Other" if i % 2 else None)
        rows.append((D1, team, "Other", *plan, "x", winner, 1, 0, 0, 0))
    return frame(spark, schemas.MATCH_HISTORY, rows)


def test_win_rate_fallback(spark):
    bands = spark.createDataFrame([("A", D1, "High", "Aggressive", "Fast")],
                                  "team_name string, match_date date, offensive_focus string, defensive_style string, pace string")
    plan = ("High", "Aggressive", "Fast")
    reset = tactics.rule_plan_of(bands, _history(spark, "A", 2, 10, plan)).first()
    kept = tactics.rule_plan_of(bands, _history(spark, "A", 3, 10, plan)).first()
    untried = tactics.rule_plan_of(bands, _history(spark, "B", 3, 10, plan)).first()
    assert (reset.offensive_focus, reset.defensive_style, reset.pace) == ("Medium", "Balanced", "Normal")
    assert (kept.offensive_focus, kept.win_rate) == ("High", 0.3)
    assert (untried.pace, untried.win_rate) == ("Normal", 0.0)
    assert reset.formation in ("4-3-3", "4-4-2", "3-5-2")


def test_box_plot_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = [float(v) for v in rng.integers(200, 300, size=37)] + [10.0, 500.0]
    df = spark.createDataFrame([("A", D1, v) for v in values], "team_name string, match_date date, s double")
    got = lineup.box_plot_stats(df, ["team_name", "match_date"], "s").first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    iqr = q3 - q1
    inside = [v for v in values if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    assert (got.q1, got.median, got.q3) == (q1, med, q3)
    assert (got.lower_whisker, got.upper_whisker) == (min(inside), max(inside))
    assert got.outliers == len(values) - len(inside)


def test_approximate_quartiles_rank_error(spark):
    rng = np.random.default_rng(5)
    rows = [player("T", f"p{i}", power=int(p)) for i, p in enumerate(rng.integers(30, 99, size=500))]
    got = lineup.score_quartiles_approximate(roster(spark, rows)).first()
    scores = sorted(float(r[3]) + 210.0 for r in rows)
    for p, v in ((0.25, got.q1), (0.5, got.median), (0.75, got.q3)):
        exact_rank = int(np.ceil(p * len(scores)))
        ranks = [i + 1 for i, s in enumerate(scores) if s == v]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= int(np.ceil(0.01 * len(scores)))


def test_plan_label_codec_keeps_hyphenated_formation(spark):
    hist = frame(spark, schemas.MATCH_HISTORY, [(D1, "A", "B", "High", "Passive", "Slow", "x", "A", 1, 0, 0, 0),
                                               (D1, "A", "B", None, "Passive", "Slow", "x", "A", 1, 0, 0, 0)])
    got = tactics.plan_label_codec(hist).collect()
    assert len(got) == 1
    r = got[0]
    assert r.plan_label == f"High-Passive-Slow-{r.decoded_formation}"
    assert r.decoded_formation in ("4-3-3", "4-4-2", "3-5-2")


def test_distributed_rank_equals_row_number(spark):
    from pyspark.sql import Window

    from teamsheet.functions.ranking import distributed_rank

    rng = np.random.default_rng(11)
    # One hot group with most rows, a few small ones, ties and nulls in the order column.
    rows = [("hot", int(v) if v % 17 else None, f"n{i}") for i, v in enumerate(rng.integers(0, 50, size=3000))]
    rows += [(f"g{i % 7}", int(i % 5), f"m{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, v long, name string")
    order = [F.col("v").desc(), F.col("name").asc()]
    got = distributed_rank(df, ["g"], order, "r").select("g", "name", "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))).select("g", "name", "r")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
