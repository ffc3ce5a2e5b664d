"""CSV and text sinks, report text, stream restarts and the batch upsert store."""

from __future__ import annotations

import os

import pytest
from teamsheet.plans import squads
from teamsheet.sources import schemas
from teamsheet.streaming import requests as request_streams
from tests.conftest import sf_dir
from tests.helpers import D1, D2, appearance, appearances, frame


def _stage(spark, df, src):
    df.coalesce(1).write.mode("append").parquet(src)


def test_request_stream_emits_each_request_once(spark, scratch):
    app = appearances(spark, [appearance("Ann", "A")])
    req = frame(spark, schemas.REQUESTS, [("A", D1, None), ("A", D2, None)])
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    _stage(spark, req, src)
    request_streams.run_request_validation(spark, src, app, ck, out)
    _stage(spark, req, src)  # the same requests again
    request_streams.run_request_validation(spark, src, app, ck, out)
    got = sorted((r.team_name, r.match_date, r.accepted) for r in request_streams.validation_results(spark, out).collect())
    assert got == [("A", D1, True), ("A", D2, False)]


def test_request_stream_checks_against_a_feed_too_large_to_broadcast(spark, scratch):
    app = appearances(spark, [appearance("Ann", "A"), appearance("Bob", "A")])
    _stage(spark, frame(spark, schemas.REQUESTS, [("A", D1, None), ("A", D2, None), ("A", D1, "B")]), f"{scratch}/src")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        request_streams.run_request_validation(spark, f"{scratch}/src", app, f"{scratch}/ck", f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    got = sorted((r.team_name, r.match_date, r.fixture_rows) for r in request_streams.validation_results(spark, f"{scratch}/out").collect())
    assert got == [("A", D1, 2), ("A", D2, 0)]


def test_schema_mismatch_is_reported(spark, scratch):
    import pytest

    from teamsheet.sources.tables import SchemaMismatch, read_table

    # A roster file whose power column was delivered as text.
    spark.createDataFrame([("A", "Ann", "Forward", "70", 1, 1, 1, 1, 1)],
                          "team_name string, name string, position string, power string, speed long, stamina long, "
                          "agility long, defensive_skill long, offensive_skill long").write.parquet(f"{scratch}/roster.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "roster")


def test_timetable_lists_both_sides_of_each_request(spark, scratch):
    folder = sf_dir()
    for _ in range(2):  # a second export replaces the first
        table = squads.match_timetable_export(spark, folder, f"{scratch}/timetable")
    named = spark.read.parquet(f"{folder}/requests.parquet").where("opponent IS NOT NULL")
    ours = squads.rule_squad_selection(spark, folder).join(named, ["team_name", "match_date"], "left_semi")
    theirs = squads.opponent_selection(spark, folder).selectExpr("name", "opponent", "match_date", "'unknown'")
    want = ours.select("name", "team_name", "match_date", "position").union(theirs)
    got = table.select("player_name", "team", "match_date", "position")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    keys = table.selectExpr("entry_time", "array_join(json_object_keys(plan), ' ') AS keys").distinct().collect()
    assert [tuple(r) for r in keys] == [("start", "offensive_focus defensive_style pace formation")]
