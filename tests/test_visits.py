"""Visits from streamed events: equal to SQL over all of them, whatever the order in which they came."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from retentio.streaming import visits
from tests.conftest import assert_same_rows


def expected(folder: str) -> list:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{folder}/events.parquet')")
    return con.execute(visits.VISIT_CONVERSION_SQL).fetchall()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_visits_equal_sql_also_after_a_restart(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(visits.visit_conversion(spark, folder), rows := expected(folder))
    assert_same_rows(visits.visit_conversion(spark, folder), rows)


def test_late_events_in_later_files_join_their_visit(spark, sf001, tmp_path):
    events = spark.read.schema(visits.EVENT_SCHEMA).parquet(f"{sf001}/events.parquet")
    source, name = str(tmp_path / "in"), f"late_{visits.source_key(str(tmp_path))}"
    for part in (2, 0, 1):  # the last file repeats the first one's rows
        rows = events.where(F.pmod(F.xxhash64("event_id"), F.lit(3)).isin(part, 2 if part == 1 else part))
        rows.coalesce(1).write.parquet(f"{source}/events_{part}.parquet")
        seen = visits.run_event_intake(spark, source, "test_events", name, f"{tmp_path}/checkpoint")
    assert seen.count() > events.count()
    assert_same_rows(visits.visits(seen), expected(sf001))


def test_a_late_event_joins_two_visits_over_midnight(spark):
    at = lambda hour, minute, day=1: dt.datetime(2024, 1, day, hour, minute)
    rows = [(1, at(23, 10), 7, "view"), (2, at(23, 35), 7, None), (3, at(0, 20, 2), 7, "purchase"), (4, at(9, 0, 5), 7, "view"), (5, None, 7, "view"), (6, at(1, 1), None, "view")]
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
    apart = visits.visits(spark.createDataFrame(rows, schema)).orderBy("visit_start").collect()
    assert [(r.visit_start, r.events, r.converted) for r in apart] == [(at(23, 10), 2, False), (at(0, 20, 2), 1, True), (at(9, 0, 5), 1, False)]
    joined = visits.visits(spark.createDataFrame([*rows, (7, at(23, 55), 7, "view")], schema)).orderBy("visit_start").collect()
    assert [(r.visit_start, r.visit_end, r.events, r.purchases) for r in joined] == [(at(23, 10), at(0, 20, 2), 4, 1), (at(9, 0, 5), at(9, 0, 5), 1, 0)]
