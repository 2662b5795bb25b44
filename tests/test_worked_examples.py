"""Marts, KPIs and decisions on a made-up week of sailings, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidewater.plans import jobs
from tidewater.schemas import RAW_SCHEMAS

D, T = dt.date, dt.datetime
SATURDAY, SUNDAY, LATER = D(2024, 6, 1), D(2024, 6, 2), D(2024, 7, 6)


def sailing(key, ship, day, hour):
    return key, ship, "R1", "P1", "P2", T(day.year, day.month, day.day, hour), T(day.year, day.month, day.day, hour + 2)


TABLES = {
    "ships": [("A ", "Alba", None, None, 1, 1, 10, D(2020, 1, 1), None), ("B", "Bora", None, None, 1, 1, 4, D(2020, 1, 1), None),
              ("C", "Cora", None, None, 1, 1, 2, D(2020, 1, 1), D(2023, 1, 1))],
    "room_class_masters": [("EC", "Economy", 1, None), ("ec", "Other", 1, None)],
    "ship_room_classes": [("A", "EC", 10, 1, 10)],
    "ports": [("P1", "North"), ("P2", "South")],
    "routes": [("R1", "North Line", True)],
    "sections": [("R1", 1, 2, "P1", "P2", 120)],
    # Two sailings on Saturday, one on Sunday without tickets, and one in July.
    "schedules": [sailing("S1", "A", SATURDAY, 8), sailing("S2　", "A", SATURDAY, 20), sailing("S3", "B", SUNDAY, 8),
                  sailing("S4", "A", LATER, 8)],
    "reservations": [("B1", "x", None, D(2024, 5, 22)), ("B2", "y", None, SATURDAY), ("B3", "z", None, D(2024, 7, 1))],
    "reservation_details": [
        ("B1", "1", "S1", "M1", "ADULT", "A", "EC", 1000), ("B1", "2", "S1", "M2", "CHILD", "A", "EC", 500),
        ("B1 ", "2", "S1", "M2", "CHILD", "A", "EC", 500),  # a repeated ticket
        ("B2", "1", "S2", None, "ADULT", "A", "EC", 1000), ("B3", "1", "S4", "M1", "ADULT", "A", "EC", 2000)],
    "inventories": [("S1", "EC", 10, 8, 10, 8)],
    "passengers": [("M1", "F", "Tokyo", D(1980, 5, 5)), ("M2", None, None, None), ("M3", "M", "Osaka", D(1990, 1, 1))],
    "holidays": [(SUNDAY, "Port day")],
    "campaigns": [("C1 ", "June", None, D(2024, 5, 1), D(2024, 6, 30), 100), ("C2", "Free", "R1", SUNDAY, SUNDAY, 0),
                  ("C3", "Unknown cost", "R1", SUNDAY, SUNDAY, None)],
    # B1 used coupons of two campaigns, one of them stored twice.
    "coupon_uses": [("B1", "C1", 50), ("B1　", "C1", 50), ("B1", "C3", 10), ("B3", "C1", None), ("B2", "C999", 5)],
    "ticket_statuses": [
        ("B1", "1", "boarded", T(2024, 6, 1, 7)), ("B1", "1", "CANCELLED", T(2024, 6, 1, 9)),
        ("B1", "2", "CANCELLED", T(2024, 5, 25)), ("B1", "2", "Confirmed ", T(2024, 5, 26)),
        ("B2 ", "1", " cancelled", T(2024, 6, 1, 19)), ("B9", "1", "BOARDED", T(2024, 6, 1, 7))],
    # Ten berths in ten days, most of them in the last three; one day is stored twice.
    "inventory_snapshots": [
        (D(2024, 5, 20), "S1", "EC", 9, 9, 20, 20), (D(2024, 5, 27), "S1 ", "EC", 9, 9, 20, 17), (D(2024, 5, 27), "S1", "EC", 9, 9, 20, 16),
        (D(2024, 5, 29), "S1", "EC", 9, 9, 20, None), (D(2024, 5, 30), "S1", "EC", 9, 9, 20, 10), (D(2024, 5, 30), "S2", "EC", 9, 9, 5, 5)],
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    for name, rows in TABLES.items():
        whole = lambda t: "long" if t.startswith("decimal") else t
        df = spark.createDataFrame(rows, ", ".join(f"{f.name} {whole(f.dataType.simpleString())}" for f in RAW_SCHEMAS[name]))
        df.select([df[f.name].cast(f.dataType) for f in RAW_SCHEMAS[name]]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_marts(spark, raw):
    assert rows(jobs.fct_ticket_sales(spark, raw), "reservation_id", "detail_id", "schedule_id", "lead_time", "applied_fare",
                "is_weekend", "is_member_flg") == [
        ("B1", "1", "S1", 10, 1000, True, True), ("B1", "2", "S1", 10, 500, True, True), ("B2", "1", "S2", 0, 1000, True, False),
        ("B3", "1", "S4", 5, 2000, True, True)]
    assert rows(jobs.fct_voyage_performance(spark, raw), "schedule_id", "sailing_number", "is_holiday", "capacity",
                "booked_passengers", "load_factor_pct", "sell_through_speed") == [
        ("S1", 1, False, 10, 2, 20.0, 2 / 11), ("S2", 2, False, 10, 1, 10.0, 1.0), ("S3", 1, True, 4, 0, 0.0, 0.0),
        ("S4", 1, False, 10, 1, 10.0, 1 / 6)]
    assert rows(jobs.dim_passengers(spark, raw), "passenger_id", "gender", "boardings", "first_boarding_date",
                "usual_route", "age_band", "total_fare", "avg_ltv") == [
        ("M1", "F", 2, SATURDAY, "North Line", 40, 3000, 1500.0), ("M2", None, 1, SATURDAY, "North Line", None, 500, 500.0)]


def test_kpis(spark, raw):
    assert rows(jobs.kpi_load_factor(spark, raw)) == [("A", "Alba", 3, 4, 30, 400 / 30), ("B", "Bora", 1, 0, 4, 0.0)]
    assert rows(jobs.kpi_arpu(spark, raw)) == [("North Line", 4, 4500, 1125.0)]
    assert rows(jobs.kpi_lead_time(spark, raw)) == [("North Line", 4, 6.25, 0, 10, 7.5)]
    assert rows(jobs.kpi_repeat_rate(spark, raw)) == [(2, 1, 0.5)]
    assert rows(jobs.kpi_member_ratio(spark, raw)) == [("North Line", 4, 3, 1, 0.75)]
    assert ("gender", "F", 1, 0.5) in rows(jobs.kpi_demographic_share(spark, raw))
    slots = rows(jobs.kpi_load_by_slot(spark, raw), "grouping", "is_weekend", "is_daytime", "sailings", "load_factor_pct")
    assert ("week_part", True, None, 4, 400 / 34) in slots and ("day_part", None, False, 1, 10.0) in slots


def test_attendance(spark, raw):
    # M1 boarded whatever was logged later; M2's ticket was reinstated but not used; B2's was cancelled.
    assert rows(jobs.voyage_attendance(spark, raw)) == [
        ("S1", 10, 2, 1, 0, 1, 10.0, 0.5), ("S2", 10, 1, 0, 1, 0, 0.0, None), ("S3", 4, 0, 0, 0, 0, 0.0, None),
        ("S4", 10, 1, 0, 0, 1, 0.0, 1.0)]


def test_stock(spark, raw):
    assert rows(jobs.stock_sell_through(spark, raw)) == [
        ("S1", "EC", D(2024, 5, 20), D(2024, 5, 30), 10, 1.0, 2.0, D(2024, 5, 30)),
        ("S2", "EC", D(2024, 5, 30), D(2024, 5, 30), 0, None, None, None)]


def test_campaigns(spark, raw):
    # M1 and M2 travelled first with C1 and C3; only M1 came back.
    assert rows(jobs.campaign_cost_effectiveness(spark, raw)) == [
        ("C1", 3, 3500, 150, 3500 / 150, 2, 1), ("C2", 0, 0, 0, None, 0, 0), ("C3", 2, 1500, None, None, 2, 1)]


def test_rightsizing(spark, raw):
    # Bora would do on Saturdays too. Cora is smaller, but out of service.
    assert rows(jobs.ship_rightsizing(spark, raw)) == [
        ("North Line", "Saturday", 1, 2, 2, 10, "B", 4, True), ("North Line", "Saturday", 2, 1, 1, 10, "B", 4, True),
        ("North Line", "Sunday", 1, 1, 0, 4, "B", 4, False)]


def test_fare_list(spark, raw):
    got = rows(jobs.seed_fare_type(spark, raw))
    assert len(got) == 9 and ("EC", 4500, False, True) in got and ("SY", 30000, True, False) in got
    assert ("ec", None, None, True) in got
    assert spark.table(jobs.own_environment(raw).model("fare_type")).columns == [
        "room_class_id", "room_class_name", "fare", "is_unit_rate", "description"]
    assert rows(jobs.fare_audit(spark, raw)) == [("EC", 4500, 5, 0, 0, 5, 0, 1000.0)]  # repeats count
