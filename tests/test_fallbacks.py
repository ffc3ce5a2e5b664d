"""Fallback paths of the learned plan and position models, on a tiny invented club folder."""

from __future__ import annotations

import pytest

from teamsheet.functions.constants import FORMATIONS, POSITIONS
from teamsheet.plans import learning, selection
from teamsheet.sources import schemas
from teamsheet.sources.tables import Tables
from teamsheet.streaming import requests
from tests.helpers import D1, appearance, player


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def _club(spark, folder):
    # All rows are made up for the test: one team of twelve, a short history and few training rows.
    squad = [player("A", f"P{i:02d}", power=60 + i, offence=85, defence=65, speed=82) for i in range(12)]
    _write(spark, folder, "roster", squad)
    _write(spark, folder, "substitutes", [(p[1], "active") for p in squad])
    _write(spark, folder, "warmups", [(p[1], "completed") for p in squad])
    _write(spark, folder, "appearances", [appearance("P00", "A"), appearance("X", "B", opponent="A")])
    _write(spark, folder, "requests", [("A", D1, "B"), ("A", D1, "B")])
    _write(spark, folder, "match_history",
           [(D1, "A", "B", "High", "Passive", "Fast", "P00, P01", "A", 1, 0, 0, 0)] * 3)
    training = [("P00", "Forward", 70, 70, 70, 70, 70, 70, 3, 5, 1, 0.5, 0.1, 80.0, 0.0, 0.0, 3, 7),
                ("P01", "Striker", 71, 70, 70, 70, 70, 70, 2, 4, 0, 0.2, 0.1, 70.0, 0.0, 0.0, None, 6)]
    _write(spark, folder, "training", training)
    _write(spark, folder, "coach_overrides", [("P00", 5)])
    _write(spark, folder, "positions", list(POSITIONS.items()))
    _write(spark, folder, "formation_slots",
           [(f, i + 1, c) for f, codes in FORMATIONS.items() for i, c in enumerate(codes)])


def test_plan_model_falls_back_to_rule_plan(spark, scratch):
    _club(spark, scratch)
    got = selection.plan_model(spark, scratch).collect()
    assert len(got) == 1
    row = got[0]
    # Fewer than 10 usable history rows: the rule plan; the team won all 3 matches with High/Passive/Fast.
    assert (row.source, row.offensive_focus, row.defensive_style, row.pace) == ("rule", "High", "Passive", "Fast")
    assert row.formation in FORMATIONS


def test_position_model_falls_back_to_formation_slots(spark, scratch):
    _club(spark, scratch)
    got = selection.position_model(spark, scratch).collect()
    assert len(got) == 11
    assert {r.source for r in got} == {"formation"}
    assert {r.position_code for r in got} <= set(POSITIONS)


def _training(n, **missing):
    # Made-up training rows; a name in ``missing`` lacks the named skill.
    columns = schemas.TABLES["training"].names
    rows = [[f"P{i:02d}", list(POSITIONS.values())[i % 2], *[60 + i] * 6, 3, 5, 1, 0.5, 0.1, 80.0, 0.0, 0.0, 3, 7] for i in range(n)]
    selected = columns.index("selected")
    for i, row in enumerate(rows):
        row[selected] = i % 2
        if row[0] in missing:
            row[columns.index(missing[row[0]])] = None
    return [tuple(r) for r in rows]


def test_selection_stops_on_too_few_training_rows(spark, scratch):
    for n in (9, 10):
        spark.createDataFrame(_training(n), schemas.TABLES["training"]).write.parquet(f"{scratch}/{n}/training.parquet")
        for name in ("appearances", "coach_overrides"):
            spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{scratch}/{n}/{name}.parquet")
    with pytest.raises(learning.TooFewTrainingRows):
        learning.selection_training(Tables(spark, f"{scratch}/9"))
    learning.selection_training(Tables(spark, f"{scratch}/10"))
