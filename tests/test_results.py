"""Team ratings, partnerships and the comparison of match records, on made-up results."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from teamsheet.operators import partnerships, ratings
from teamsheet.sources import schemas
from tests.helpers import appearances, frame, roster

DAY = dt.date(2024, 6, 1)


def _match(home, away, winner, day=DAY, names=None, goals=1):
    return (day, home, away, "High", "Passive", "Fast", names, winner, goals, 0, 0, 0)


def _history(spark, rows):
    return frame(spark, schemas.MATCH_HISTORY, rows)


def _season(n=500, seed=4):
    """Two leagues that never meet, one strong team, repeats from both sides, and rows that are no results."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        league = rng.choice(["ABCDEFGH", "xyz"])
        home, away = rng.sample(league, 2)
        winner = "A" if "A" in (home, away) else rng.choice([home, away, None])
        rows.append(_match(home, away, winner, DAY + dt.timedelta(days=rng.randrange(200))))
    rows += [(r[0], r[2], r[1], *r[3:]) for r in rows[:100]] + rows[:50]
    return rows + [_match("A", "A", "A"), _match("A", "B", "C"), _match("A", None, None), _match("Q", "R", "Q"), _match("R", "Q", "R")]


def _solved(rows):
    results = {(r[0], *sorted(r[1:3]), r[7]) for r in rows if r[2] and r[1] != r[2] and r[7] in (None, r[1], r[2])}
    teams = sorted({t for r in results for t in r[1:3]})
    at = {t: i for i, t in enumerate(teams)}
    own, right, record = 2 * np.eye(len(teams)), np.ones(len(teams)), np.zeros((len(teams), 3), int)
    for _, a, b, winner in results:
        for team, other in ((a, b), (b, a)):
            own[at[team], at[team]] += 1
            own[at[team], at[other]] -= 1
            right[at[team]] += 0 if winner is None else 0.5 if winner == team else -0.5
            record[at[team]] += (1, winner == team, winner == other)
    return {t: (*map(int, record[at[t]]), rating) for t, rating in zip(teams, np.linalg.solve(own, right))}


def test_ratings_solve_their_equations(spark):
    rows = _season()
    got = {r.team_name: tuple(r)[1:] for r in ratings.team_strength_ratings(_history(spark, rows)).collect()}
    want = _solved(rows)
    assert got.keys() == want.keys()
    for team, (*record, rating) in want.items():
        assert list(got[team][:3]) == record and got[team][3] == pytest.approx(rating, abs=1e-10)
    assert sum(r[3] for r in got.values()) / len(got) == pytest.approx(0.5, abs=1e-10)


def test_ratings_without_wins_or_results(spark):
    assert ratings.team_strength_ratings(_history(spark, [])).count() == 0
    drawn = ratings.team_strength_ratings(_history(spark, [_match("A", "B", None)])).collect()
    assert sorted(map(tuple, drawn)) == [("A", 1, 0, 0, 0.5), ("B", 1, 0, 0, 0.5)]


def test_partnerships_count_lineups_with_both_or_one(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [_match("A", "B", "A", day(0), "Cy, Ann,Bo,Ann"), _match("A", "B", None, day(1), "Ann,Bo"), _match("A", "B", "A", day(2), " Ann ,"),
            _match("A", "B", "B", day(3), None), _match("B", "A", "B", day(4), "Ann,Dee")]
    got = partnerships.starting_partnerships(_history(spark, rows + rows[:1])).collect()
    assert sorted(map(tuple, got)) == [
        ("A", "Ann", "Bo", 2, 1, 0.5, 1, 1, 1.0), ("A", "Ann", "Cy", 1, 1, 1.0, 2, 1, 0.5),
        ("A", "Bo", "Cy", 1, 1, 1.0, 1, 0, 0.0), ("B", "Ann", "Dee", 1, 1, 1.0, 0, 0, None),
    ]
