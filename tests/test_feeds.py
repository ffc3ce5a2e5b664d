"""Small cases of the feed jobs that the given tables don't hold, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from teamsheet.operators import fixtures, quality, tactics
from teamsheet.sources import schemas
from tests.helpers import D1, D2, frame


def test_a_table_without_rows_still_has_a_profile(spark):
    empty = frame(spark, schemas.TABLES["coach_overrides"], [])
    got = sorted(map(tuple, quality.column_profile("coach_overrides", empty).collect()))
    assert got == [("coach_overrides", c, 0, 0, 0, 0) for c in ("coach_rating", "name")]


def test_all_white_space_around_listed_names_goes(spark):
    row = (D1, "Reds", "Blues", "High", "Balanced", "Fast", "Ann,\tBo Li \n, ,\r\nCy", None, 0, 0, 0, 0)
    history = frame(spark, schemas.MATCH_HISTORY, [row])
    assert [r.name for r in tactics.history_lineup_members(history).orderBy("member_no").collect()] == ["Ann", "Bo Li", "Cy"]


def test_a_second_opponent_is_rejected_with_a_reason(spark):
    asked = [("Reds", D1, "Blues"), ("Reds", D1, "Greens"), ("Reds", D1, "Blues"), ("Reds", D2, "Blues"), ("Reds", D2, None)]
    requests = frame(spark, schemas.TABLES["requests"], asked)
    assert [tuple(r) for r in fixtures.rejected_opponents(requests).collect()] == [("Reds", D1, "Blues", "other_opponent")]
    assert {tuple(r) for r in fixtures.request_opponents(requests).collect()} == {("Reds", D1, "Greens"), ("Reds", D2, "Blues")}


def test_whole_rows_are_compared_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 1000)
    rows = [(i, None if i % 2 else "a") for i in range(900)] + [(-1, None)] * 5000
    copies = quality.row_copies(spark.createDataFrame(rows, "i int, t string")).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.i, r.t): r._copies for r in copies} == {(i, None if i % 2 else "a"): 1 for i in range(900)} | {(-1, None): 5000}
    assert len({r.task for r in copies}) == 6
