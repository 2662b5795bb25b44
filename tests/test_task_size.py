"""How tickets are brought together before they are reduced, seen in Spark's plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import data_dir
from tidewater.operators import quality
from tidewater.plans import jobs, marts
from tidewater.plans.refresh import set_apart
from tidewater.plans.warehouse import FerryWarehouse
from tidewater.schemas import RAW_SCHEMAS, SOURCE_TABLES


def _spreads(df) -> int:
    """How often a plan deals rows over a fixed number of parts."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression")


def test_repeated_rows_are_compared_after_the_shuffle(spark):
    assert _spreads(jobs.stg_deduplicate(spark, data_dir("sf0.001"))) == 1


def test_bookings_are_brought_together_before_they_are_reduced(spark):
    assert _spreads(jobs.no_show_candidates(spark, data_dir("sf0.001"))) == 2


def test_stock_is_compared_with_tickets_brought_together_by_class(spark):
    assert _spreads(jobs.inventory_reconciliation(spark, data_dir("sf0.001"))) == 1


def test_overbooking_counts_tickets_brought_together_by_class(spark):
    assert _spreads(jobs.overbooking_report(spark, data_dir("sf0.001"))) == 1


def test_tickets_meet_bookings_without_sorting_wide_rows(spark):
    plan = FerryWarehouse(spark, data_dir("sf0.001")).reservation_combined_with_route._jdf.queryExecution()
    assert "ShuffledHashJoin [reservation_id" in plan.executedPlan().toString()


def _keys(spark, name, *values):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_repeated_tickets_are_found_where_bookings_were_joined(spark):
    fare = Decimal("100.000")
    good = ("B1", "1", "S1", None, "ADULT", "H1", "C1", fare)
    rows = [good, good, ("B1 ", "1", "S1", None, "ADULT", "H1", "C1", fare), (None, *good[1:]), ("B9", *good[1:]),
            ("B1", "2", "S9", *good[3:]), ("B1", "3", "S1", None, "ADULT", "H1", "C9", fare)]
    columns = ["reservation_id", "detail_id", "schedule_id", "passenger_id", "passenger_type", "ship_id", "room_class_id",
               "applied_fare"]
    details = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns[:-1]) + ", applied_fare decimal(18,3)")
    screened = quality.screen_tickets(details, _keys(spark, "reservation_id", "B1", " B1"), _keys(spark, "schedule_id", "S1"),
                                      _keys(spark, "room_class_id", "C1"))
    shuffles = [line for line in screened._jdf.queryExecution().executedPlan().toString().splitlines()
                if "Exchange hashpartitioning" in line]
    assert shuffles and not any("applied_fare" in line for line in shuffles)
    assert sorted((r.reservation_id or "", r.detail_id, r.reason or "") for r in screened.collect()) == [
        ("", "1", "missing_required"), ("B1", "1", ""), ("B1", "1", ""), ("B1", "1", "duplicate"),
        ("B1", "2", "unknown_sailing"), ("B1", "3", "unknown_class"), ("B9", "1", "unknown_booking")]


def test_orphans_are_looked_up_without_counting_rows_by_key(spark):
    tables = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in SOURCE_TABLES + ("passengers",)}
    tickets = [("B1", "P1"), ("B1 ", "P1"), ("B2", None), (None, " "), ("B3", "P9"), ("B3", "P9")]
    tables["reservation_details"] = spark.createDataFrame(tickets, "reservation_id string, passenger_id string").selectExpr(
        *[c if c in ("reservation_id", "passenger_id") else f"CAST(NULL AS STRING) AS {c}"
          for c in RAW_SCHEMAS["reservation_details"].fieldNames()])
    tables["reservations"] = _keys(spark, "reservation_id", "B1", "B1", "B2", None)
    tables["passengers"] = _keys(spark, "passenger_id", "P1 ", "")
    report = quality.referential_integrity_report(tables)
    assert report._jdf.queryExecution().executedPlan().toString().count("LeftAnti, BuildRight") == 2
    found = {r[0]: tuple(r[1:]) for r in report.collect()}
    assert (found["ticket_booking"], found["ticket_passenger"]) == ((6, 1, 2), (6, 2, 2))
    assert (found["ticket_sailing"], found["sailing_ship"]) == ((6, 6, 0), (0, 0, 0))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_months_are_gathered_before_weekdays_are_added(spark):
    wh = FerryWarehouse(spark, data_dir("sf0.001"))
    fact = marts.fct_ticket_sales(wh.reservation_combined_with_route, wh.stg_routes, by_month=True)
    above, below = fact._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions", 1)
    assert "EEEE" in above and "is_member_flg" in above
    assert "EEEE" not in below.split("Aggregate")[0] and "is_member_flg" not in below


def test_passengers_are_measured_where_their_trips_were_brought_together(spark):
    day = lambda d: dt.date(2024, 5, d)
    rows = [("P1", "S1", "North", day(1), 10), ("P1", "S1", "North", day(1), 20), ("P1", "S1", "East", day(2), None),
            ("P1", "S2", "East", day(3), 5), ("P1", None, None, day(9), 1), ("P1", None, None, day(9), 1),
            ("P1", None, None, day(9), 1), ("P2", "S1", None, day(1), None), ("", "S1", "North", day(1), 7)]
    tickets = spark.createDataFrame(
        rows, "passenger_id string, schedule_id string, route_name string, departure_date date, applied_fare long")
    members = spark.createDataFrame([(" P1", "F", "Kobe", day(1))],
                                    "passenger_id string, gender string, residence string, birth_date date")
    passengers = marts.dim_passengers(tickets, members)
    # One exchange reduces the trips, one brings them together, and one is for the members.
    assert _plan(passengers).count("Exchange hashpartitioning(passenger_id") == 3
    got = {r.passenger_id: (r.boardings, r.first_boarding_date, r.latest_boarding_date, r.usual_route, r.total_fare,
                            r.residence) for r in passengers.collect()}
    assert got == {"P1": (2, day(1), day(9), "East", 38, "Kobe"), "P2": (1, day(1), day(1), None, None, None)}


def test_rows_are_compared_once_before_they_are_set_apart(spark):
    ports = spark.createDataFrame([("A", "x"), ("A", "x"), ("A ", "y"), (None, "z")], "port_id string, port_name string")
    passed, aside = set_apart(ports, "ports")
    assert "Exchange" not in _plan(passed) + _plan(aside)
    assert passed.collect() == [("A", "x")]
    assert sorted((r.reason, r.copies) for r in aside.collect()) == [
        ("missing_value", 1), ("repeated_id", 1), ("repeated_row", 1)]
