"""Form before a match, feed repair, feature drift and the backtest, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from teamsheet.operators import backtest, drift, form
from tests.helpers import appearances, player, roster

DAY = dt.date(2024, 6, 1)


def _season(seed=1, n=400):
    rng = random.Random(seed)
    maybe = lambda most: None if rng.random() < 0.1 else rng.randrange(most)
    return [
        (rng.choice(["Ann", "Bo", "Cy", "Cy ", "cy", None]), rng.choice(["Reds", "reds", "Blues"]), rng.choice(["start", " Start", "sub", None]),
         DAY + dt.timedelta(days=rng.randrange(60)), rng.choice(["Blues", "Reds "]), maybe(3), maybe(2), maybe(2), maybe(2), maybe(90))
        for _ in range(n)
    ]


def _form_by_hand(rows):
    out = []
    for name, team, entry, day, opponent, *_ in (r for r in rows if r[0] is not None):
        past = [r for r in rows if r[0] == name and r[3] < day]
        mean = lambda i: sum(own) / len(own) if (own := [r[i] for r in past if r[i] is not None]) else 0.0
        rate = lambda i: sum(r[i] or 0 for r in past) / len(past) if past else 0.0
        numbers = (mean(5), mean(6), mean(9), rate(7), rate(8))
        started = None if entry is None else entry.strip(" ").lower() == "start"
        out.append((name, team, day, opponent, started, len(past), sum(r[1] == team for r in past), *(round(x, 9) for x in numbers)))
    return sorted(out, key=str)


def test_form_equals_a_plain_loop_and_ignores_later_matches(spark):
    rows = _season()
    got = form.player_form_before_match(appearances(spark, rows)).collect()
    rounded = sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in got), key=str)
    assert rounded == _form_by_hand(rows)
    cut = DAY + dt.timedelta(days=30)
    earlier = form.player_form_before_match(appearances(spark, [r for r in rows if r[3] <= cut])).collect()
    assert sorted(earlier, key=str) == sorted((r for r in got if r.match_date <= cut), key=str)


def test_form_is_moved_twice_at_most_and_keeps_every_copy(spark):
    rows = _season(seed=2, n=60)
    found = form.player_form_before_match(appearances(spark, rows * 3))
    assert found.count() == 3 * sum(r[0] is not None for r in rows)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2


def test_drift_equals_numpy(spark):
    rng = np.random.default_rng(3)
    sides = [rng.integers(0, 12, (300, 3)).astype(float), rng.normal(5, 4, (170, 3)).round()]
    sides[1][:, 1] += 40
    frames = []
    for side in sides:
        rows = [[None if rng.random() < 0.1 else float(x) for x in row] for row in side]
        side[:] = [[np.nan if x is None else x for x in row] for row in rows]
        frames.append(spark.createDataFrame([(*r, None) for r in rows], "a double, b double, c double, d double"))
    got = {r.feature: r for r in drift.feature_drift(*frames, ["a", "b", "c", "d"]).collect()}
    for i, feature in enumerate("abc"):
        x, y = (np.sort(side[:, i][~np.isnan(side[:, i])]) for side in sides)
        at = np.concatenate([x, y])
        want = np.abs(np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)).max()
        row = got[feature]
        assert (row.training_rows, row.scoring_rows) == (len(x), len(y))
        assert np.allclose([row.distance, row.training_mean, row.scoring_mean], [want, x.mean(), y.mean()])
    assert got["b"].distance == 1.0
    assert tuple(got["d"])[1:] == (0, 0, None, None, None)
    empty = drift.feature_drift(frames[0], frames[1].limit(0), ["a"]).first()
    assert empty.training_rows > 0 and empty.scoring_rows == 0 and empty.distance is None


def test_backtest_learns_from_earlier_matches_only(spark):
    rng = random.Random(4)
    squad = [f"P{i:02}" for i in range(16)]
    rows = []
    for week in range(40):
        # The first eleven start and play long, whatever their skills; two swap in every match.
        order = squad[:]
        i, j = rng.randrange(11), rng.randrange(11, 16)
        order[i], order[j] = order[j], order[i]
        rows += [(n, "Reds", "start" if k < 11 else "sub", DAY + dt.timedelta(days=7 * week), "Blues", 0, 0, 0, 0, 85 if k < 11 else 15) for k, n in enumerate(order)]
    people = roster(spark, [player("Reds", n, power=50 + i) for i, n in enumerate(squad)])
    since = DAY + dt.timedelta(days=7 * 30)
    found = backtest.selection_backtest(appearances(spark, rows), people, str(since)).collect()
    assert len(found) == 10 and {(r.players, r.starters) for r in found} == {(16, 11)}
    assert all(6 <= h <= 11 for r in found for h in (r.model_hits, r.rule_hits))
    assert sum(r.model_hits for r in found) >= 95 > sum(r.rule_hits for r in found)
    assert backtest.selection_backtest(appearances(spark, rows), people, str(DAY)).count() == 40
