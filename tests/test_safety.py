"""Dates, deletions and shapes that must not lose or undo data. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlake.operators.calendar import calendar_covering, roll_back_to_business_day
from freightlake.plans import facts, loads


def test_calendar_covers_the_dates_it_is_asked_for(spark):
    days = spark.createDataFrame([(dt.datetime(2034, 1, 1, 15),), (dt.datetime(2011, 5, 7, 15),), (None,)], "at timestamp")
    rolled = roll_back_to_business_day(days.select(F.to_date("at").alias("day")), "day", calendar_covering(days, "at"))
    assert {(r["day"], r["business_day"]) for r in rolled.collect()} == {
        (dt.date(2034, 1, 1), dt.date(2033, 12, 30)),
        (dt.date(2011, 5, 7), dt.date(2011, 5, 6)),
        (None, None),
    }


@pytest.mark.parametrize(
    "body",
    [
        '{"result": {"vIAGENS": [%s]}}',
        '{"RESULT": [%s]}',
        '{"result": [{"Viagens": [%s]}]}',
        '{"result": {"Viagens": %s}}',
        '{"Viagens": [%s]}',
        "[%s]",
        "%s",
    ],
)
def test_trips_are_found_in_every_shape(spark, body):
    rows = [(1, None, body % '{"CodSolicitacao": 5}'), (2, None, '{"result": [')]
    payloads = spark.createDataFrame(rows, "arrival_seq long, fetched_at timestamp, body string")
    assert [r["arrival_seq"] for r in loads.parse_trip_payloads(payloads).collect()] == [1]


def test_a_deleted_row_that_returns_is_an_update(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, value string")
    state = facts.merge_by_hash(None, rows, ["id"]).drop("action")
    state = facts.merge_by_hash(state, rows.where("id = 1"), ["id"], mark_absent=True).drop("action")
    back = facts.merge_by_hash(state, rows, ["id"], mark_absent=True)
    assert {r["id"]: (r["action"], r["deleted"]) for r in back.collect()} == {1: ("unchanged", False), 2: ("update", False)}
