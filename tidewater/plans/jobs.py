"""Ready-to-run jobs: each takes a session and the folder of raw extracts.

Every job reads the raw tables under ``raw_dir`` (one Parquet table per extract, named after
it) and returns its result as a DataFrame. Reports read the joined tables and marts as
published in ``environment``; whatever isn't published yet from the present raw files is
published first, except for the wide per-ticket table, of which a report needs few columns.
By default each raw folder has schemas of its own in the catalogue.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import is_identified, trim_key
from tidewater.operators import graph, intermediate, quality, staging
from tidewater.plans import analyses, decisions, kpis, marts, models, refresh
from tidewater.plans.warehouse import FerryWarehouse
from tidewater.schemas import MODEL_TABLES
from tidewater.session import scratch_path
from tidewater.sources.publish import MonthlyTable, publish_table
from tidewater.sources.raw import Environment, RawTables, fare_type, ingest_all, read_raw_table
from tidewater.streaming import tickets as tickets_stream

AS_OF_DATE = dt.date(2026, 1, 1)
SUMMER = (dt.date(2024, 7, 1), dt.date(2024, 8, 31))
AUTUMN = (dt.date(2024, 9, 1), dt.date(2024, 11, 30))
FORECAST_CUT = dt.date(2025, 7, 1)


def own_environment(raw_dir: str) -> Environment:
    """Schemas for the models over one raw folder."""
    return Environment("prd", f"ferry_{hashlib.sha1(raw_dir.rstrip('/').encode()).hexdigest()[:10]}")


def _wh(spark, raw_dir, environment=None) -> FerryWarehouse:
    return FerryWarehouse(spark, raw_dir, environment=environment or own_environment(raw_dir))


# Staging models.
def stg_ships(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_ships


def stg_room_class_masters(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_room_class_masters


def stg_ship_room_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_ship_room_classes


def stg_ports(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_ports


def stg_routes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_routes


def stg_sections(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_sections


def stg_schedules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_schedules


def stg_reservations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_reservations


def stg_reservation_details(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_reservation_details


def stg_inventories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_inventories


def stg_deduplicate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw tickets with exact repeated rows collapsed to one."""
    return staging.stg_deduplicate(RawTables(spark, raw_dir)["reservation_details"])


def stg_timezone_adjust(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw timetable with times moved from UTC to Tokyo wall-clock time."""
    return staging.stg_timezone_adjust(RawTables(spark, raw_dir)["schedules"],
                                       ["departure_time", "arrival_time"], "UTC", "Asia/Tokyo")


# Builds.
def warehouse_refresh(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Nightly full build; one status row per model."""
    return refresh.warehouse_refresh(spark, raw_dir, environment or own_environment(raw_dir))


def staging_refresh(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Staging layer only; one status row per staging model."""
    return refresh.staging_refresh(spark, raw_dir, environment or own_environment(raw_dir))


def sales_domain_refresh(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Sales domain only, reading the last published per-sailing table."""
    return refresh.sales_domain_refresh(spark, raw_dir, environment or own_environment(raw_dir))


def refresh_restart(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Rerun the full build, keeping what an interrupted run published from the same raw files."""
    return refresh.warehouse_refresh(spark, raw_dir, environment or own_environment(raw_dir), resume=True)


def quarantined_refresh(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Full build on dirty extracts: rows that fail the source tests are set aside first."""
    return refresh.quarantined_refresh(spark, raw_dir, environment or own_environment(raw_dir))


def reporting_refresh(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Publish the three marts once, then write all KPI reports from them."""
    return refresh.reporting_refresh(spark, raw_dir, environment or own_environment(raw_dir))


def environment_publish(spark: SparkSession, raw_dir: str, environment: Environment = Environment("stg", "ferry"),
                        as_of: dt.datetime = dt.datetime(2026, 1, 15, 18, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Load the extracts into an environment and publish every model there; one row per relation."""
    return refresh.environment_publish(spark, raw_dir, environment, as_of)


def raw_ingest(spark: SparkSession, raw_dir: str, env: str = "dev") -> DataFrame:
    """Load the twelve extracts into an environment's raw schema; rows written per table."""
    return ingest_all(spark, env, raw_dir, MODEL_TABLES)


def raw_table_read(spark: SparkSession, env: str = "dev", table: str = "reservation_details") -> DataFrame:
    """One raw table of an environment, as last loaded."""
    return read_raw_table(spark, env, table)


def seed_fare_type(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Publish the fare list, and show which cabin classes have a fare."""
    environment = environment or own_environment(raw_dir)
    fares = publish_table(fare_type(spark), environment.model("fare_type"))
    return quality.class_fares(fares, _wh(spark, raw_dir).stg_room_class_masters)


def incremental_ticket_merge(spark: SparkSession, initial: DataFrame, batches, relation: str) -> DataFrame:
    """Merge ticket batches into the ticket sales fact, published as ``relation``.

    ``initial`` is the fact as first built and ``batches`` the incoming fact rows, in arrival
    order. A batch costs as much as it has rows, whatever the size of the fact.
    """
    keys = ["reservation_id", "detail_id"]
    fact = MonthlyTable(initial, relation, "departure_date", keys)
    for batch in batches:
        fact.merge(batch, keys)
    return fact.read()


# Joined tables and marts, written anew by each run.
def _rebuilt(spark, raw_dir, name, columns, environment=None) -> DataFrame:
    wh = _wh(spark, raw_dir, environment)
    return wh.publish(name, wh.derive(name)).select(*columns)


def int_vessel_schedules(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    return _rebuilt(spark, raw_dir, "int_vessel_schedules", intermediate.VESSEL_SCHEDULE_COLUMNS, environment)


def int_reservation_combined(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    return _rebuilt(spark, raw_dir, "int_reservation_combined", intermediate.RESERVATION_COMBINED_COLUMNS, environment)


def int_daily_inventory_metrics(spark: SparkSession, raw_dir: str, environment: Environment | None = None
                                ) -> DataFrame:
    return _rebuilt(spark, raw_dir, "int_daily_inventory_metrics", ["*"], environment)


def date_diff_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    return intermediate.lead_time_units(_wh(spark, raw_dir).current("int_reservation_combined"))


# Data-quality reports.
def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.not_null_report(RawTables(spark, raw_dir))


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.unique_report(RawTables(spark, raw_dir))


def referential_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.referential_integrity_report(RawTables(spark, raw_dir))


def quarantine_invalid_tickets(spark: SparkSession, raw_dir: str,
                               environment: Environment | None = None) -> DataFrame:
    """Screen raw tickets; publish the clean and quarantined rows; return the quarantine.

    The screened rows are written once, as one table split into an
    ``outcome=clean`` and an ``outcome=quarantine`` folder, so the clean
    ticket table and the quarantine are one consistent build.
    """
    raw = RawTables(spark, raw_dir)
    screened = quality.screen_tickets(raw["reservation_details"], raw["reservations"],
                                      raw["schedules"], raw["room_class_masters"])
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    table = publish_table(screened.withColumn("outcome", outcome),
                          (environment or own_environment(raw_dir)).model("ticket_screening"), partition_by="outcome",
                          gather=False)
    return table.where(F.col("outcome") == "quarantine").select(
        "reservation_id", "detail_id", "reason")


def inventory_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return quality.inventory_reconciliation(wh.stg_inventories, wh.stg_reservation_details)


def ship_rotation_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.ship_rotation_conflicts(_wh(spark, raw_dir).stg_schedules)


def ship_capacity_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return quality.ship_capacity_check(wh.stg_ships, wh.stg_ship_room_classes)


def fare_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Charged fares against the published fare list."""
    fares = publish_table(fare_type(spark), own_environment(raw_dir).model("fare_type"))
    return quality.fare_audit(_wh(spark, raw_dir).stg_reservation_details, fares)


# Marts.
def fct_ticket_sales(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Ticket sales fact, published in folders by departure month."""
    return _rebuilt(spark, raw_dir, "fct_ticket_sales", marts.TICKET_SALES_COLUMNS, environment)


def fct_voyage_performance(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Voyage fact, published in folders by departure month."""
    return _rebuilt(spark, raw_dir, "fct_voyage_performance", marts.VOYAGE_COLUMNS, environment)


def dim_passengers(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Passenger dimension, published as a table."""
    return _rebuilt(spark, raw_dir, "dim_passengers", ["*"], environment)


def passenger_master_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).passenger_master_clean


# KPIs.
def kpi_load_factor(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_load_factor(_wh(spark, raw_dir).fct_voyage_performance)


def kpi_lead_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_lead_time(_wh(spark, raw_dir).fct_ticket_sales)


def kpi_arpu(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_arpu(_wh(spark, raw_dir).fct_ticket_sales)


def kpi_repeat_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_repeat_rate(_wh(spark, raw_dir).dim_passengers)


def kpi_demographic_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_demographic_share(_wh(spark, raw_dir).dim_passengers)


def kpi_member_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_member_ratio(_wh(spark, raw_dir).fct_ticket_sales)


def kpi_load_by_slot(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_load_by_slot(_wh(spark, raw_dir).fct_voyage_performance)


def sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.sales_summary(_wh(spark, raw_dir).fct_ticket_sales)


def booking_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.booking_curve(_wh(spark, raw_dir).fct_ticket_sales)


def lapsed_new_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return kpis.lapsed_new_customers(wh.dim_passengers, wh.fct_ticket_sales, SUMMER, AUTUMN)


def low_demand_slots(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.low_demand_slots(_wh(spark, raw_dir).fct_voyage_performance, 20.0)


# Analyses.
def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.cohort_retention(_wh(spark, raw_dir).fct_ticket_sales)


def daily_booking_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.daily_booking_trend(_wh(spark, raw_dir).fct_ticket_sales)


def top_routes_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.top_routes_monthly(_wh(spark, raw_dir).fct_ticket_sales)


def top_passengers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.top_passengers(_wh(spark, raw_dir).dim_passengers)


def port_daily_traffic(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.port_daily_traffic(_wh(spark, raw_dir).current("int_reservation_combined"))


def od_demand_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.od_demand_matrix(_wh(spark, raw_dir).current("int_reservation_combined"))


def load_by_holiday(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.load_by_holiday(_wh(spark, raw_dir).fct_voyage_performance)


def rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.rfm_segments(_wh(spark, raw_dir).dim_passengers, AS_OF_DATE)


def overbooking_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analyses.overbooking_report(wh.stg_reservation_details, wh.stg_schedules,
                                       wh.stg_ship_room_classes)


def pickup_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.pickup_forecast(_wh(spark, raw_dir).fct_ticket_sales, FORECAST_CUT)


def approx_distinct_passengers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.approx_distinct_passengers(_wh(spark, raw_dir).fct_ticket_sales)


def approx_fare_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.approx_fare_quantiles(_wh(spark, raw_dir).fct_ticket_sales)


# Decisions on ships, stock and campaigns.
def voyage_attendance(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return decisions.voyage_attendance(wh.fct_voyage_performance, wh.fct_ticket_sales, wh.raw["ticket_statuses"])


def stock_sell_through(spark: SparkSession, raw_dir: str) -> DataFrame:
    return decisions.stock_sell_through(RawTables(spark, raw_dir)["inventory_snapshots"])


def campaign_cost_effectiveness(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return decisions.campaign_cost_effectiveness(wh.fct_ticket_sales, wh.raw["campaigns"], wh.raw["coupon_uses"])


def ship_rightsizing(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return decisions.ship_rightsizing(wh.fct_voyage_performance, wh.stg_ships)


def cabin_class_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return decisions.cabin_class_mix(_wh(spark, raw_dir).fct_ticket_sales)


def ship_berth_utilization(spark: SparkSession, raw_dir: str, first: dt.date = dt.date(2024, 1, 1),
                           last: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return decisions.ship_berth_utilization(wh.stg_inventories, wh.stg_schedules, first, last)


def no_show_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return decisions.no_show_candidates(wh.stg_reservations, wh.stg_reservation_details, wh.stg_schedules)


# Streams over the ticket table.
def _stream_args(spark, raw_dir, output_dir):
    """Stream source, output folder and base path for the ticket table under ``raw_dir``.

    A file stream watches a folder; the ticket table here is one Parquet
    table named ``reservation_details.parquet`` (a file or a folder), so it
    is watched through a one-name pattern relative to ``raw_dir``.
    """
    root = output_dir or scratch_path(spark, "tidewater-streams", own_environment(raw_dir).base)
    return f"{raw_dir}/reservation_details.parque[t]", root, raw_dir


def stream_ticket_ingest(spark: SparkSession, raw_dir: str, output_dir: str | None = None
                         ) -> DataFrame:
    source, root, base = _stream_args(spark, raw_dir, output_dir)
    return tickets_stream.ingest_ticket_stream(spark, source, root, base_path=base)


def stream_sailing_bookings(spark: SparkSession, raw_dir: str, output_dir: str | None = None
                            ) -> DataFrame:
    source, root, base = _stream_args(spark, raw_dir, output_dir)
    return tickets_stream.sailing_bookings_stream(spark, source, root, base_path=base)


def stream_daily_revenue(spark: SparkSession, raw_dir: str, output_dir: str | None = None
                         ) -> DataFrame:
    source, root, base = _stream_args(spark, raw_dir, output_dir)
    return tickets_stream.daily_revenue_stream(
        spark, source, _wh(spark, raw_dir).stg_reservations, root, base_path=base)


def stream_sellout_times(spark: SparkSession, raw_dir: str, output_dir: str | None = None
                         ) -> DataFrame:
    source, root, base = _stream_args(spark, raw_dir, output_dir)
    wh = _wh(spark, raw_dir)
    return tickets_stream.sellout_times_stream(
        spark, source, wh.stg_reservations, wh.stg_inventories, root, base_path=base)


# Identity linking.
def booker_identity_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings linked through a shared e-mail address or member number."""
    wh = _wh(spark, raw_dir)
    nodes = wh.stg_reservations.select(F.col("reservation_id").alias("node"))
    email = F.lower(trim_key("reservation_email"))
    by_email = wh.stg_reservations.select(
        F.col("reservation_id").alias("node"),
        F.when(email != "", F.concat(F.lit("e:"), email)).alias("key"))
    by_member = wh.stg_reservation_details.where(is_identified("passenger_id")).select(
        F.col("reservation_id").alias("node"), F.concat(F.lit("p:"), "passenger_id").alias("key"))
    labels = graph.connected_components(nodes, by_email.unionByName(by_member))
    return graph.with_component_size(labels, "reservation_id", "component_id", "component_size")


def co_travel_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Members linked by sharing a booking, closed transitively."""
    t = _wh(spark, raw_dir).stg_reservation_details.where(is_identified("passenger_id"))
    nodes = t.select(F.col("passenger_id").alias("node"))
    edges = t.select(F.col("passenger_id").alias("node"), F.col("reservation_id").alias("key"))
    labels = graph.connected_components(nodes, edges)
    return graph.with_component_size(labels, "passenger_id", "group_id", "group_size")


# Models.
def sailing_demand_forecast(spark: SparkSession, raw_dir: str, environment: Environment | None = None) -> DataFrame:
    """Predicted bookings of sailings from the forecast cut on; published as a table."""
    wh = _wh(spark, raw_dir, environment)
    pred = models.sailing_demand_forecast(wh.fct_voyage_performance, wh.stg_schedules, FORECAST_CUT)
    return publish_table(pred, wh.environment.model("sailing_demand_forecast"))


def repeat_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return models.repeat_propensity(wh.fct_ticket_sales, wh.dim_passengers, FORECAST_CUT)


def passenger_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return models.passenger_clusters(wh.fct_ticket_sales, wh.dim_passengers)
