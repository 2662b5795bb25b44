"""Declared schemas of the raw extracts.

Every field is nullable, so that bad rows reach the data-quality checks
instead of failing the read. IDs are strings as exported from fixed-width
source columns; timetable times are zone-less wall-clock datetimes.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DateType(), T.BooleanType()
NTZ = T.TimestampNTZType()
DEC = T.DecimalType(18, 3)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "ships": _schema(
        ("ship_id", S), ("ship_name", S), ("length", DEC), ("width", DEC),
        ("gross_tonnage", L), ("service_speed", L), ("max_passenger_capacity", L),
        ("start_date", D), ("end_date", D)),
    "room_class_masters": _schema(
        ("room_class_id", S), ("room_class_name", S), ("capacity_per_room", L),
        ("description", S)),
    "ship_room_classes": _schema(
        ("ship_id", S), ("room_class_id", S), ("room_count", L),
        ("capacity_per_room", L), ("total_occupancy", L)),
    "ports": _schema(("port_id", S), ("port_name", S)),
    "routes": _schema(("route_id", S), ("route_name", S), ("is_active", B)),
    "sections": _schema(
        ("route_id", S), ("dep_section_seq", L), ("arr_section_seq", L),
        ("departure_port_id", S), ("arrival_port_id", S), ("travel_time_minutes", L)),
    "schedules": _schema(
        ("schedule_id", S), ("ship_id", S), ("route_id", S),
        ("departure_port_id", S), ("arrival_port_id", S),
        ("departure_time", NTZ), ("arrival_time", NTZ)),
    "reservations": _schema(
        ("reservation_id", S), ("reservation_name", S), ("reservation_email", S),
        ("reservation_date", D)),
    "reservation_details": _schema(
        ("reservation_id", S), ("detail_id", S), ("schedule_id", S),
        ("passenger_id", S), ("passenger_type", S), ("ship_id", S),
        ("room_class_id", S), ("applied_fare", DEC)),
    "inventories": _schema(
        ("schedule_id", S), ("room_class_id", S), ("room_count", L),
        ("remaining_room_cnt", L), ("num_of_people", L), ("remaining_num_of_people", L)),
    "passengers": _schema(
        ("passenger_id", S), ("gender", S), ("residence", S), ("birth_date", D)),
    "holidays": _schema(("holiday_date", D), ("holiday_name", S)),
    "campaigns": _schema(
        ("campaign_id", S), ("campaign_name", S), ("route_id", S), ("start_date", D),
        ("end_date", D), ("campaign_cost", L)),
    "coupon_uses": _schema(("reservation_id", S), ("campaign_id", S), ("discount_amount", L)),
    "ticket_statuses": _schema(
        ("reservation_id", S), ("detail_id", S), ("status", S), ("status_time", NTZ)),
    "inventory_snapshots": _schema(
        ("snapshot_date", D), ("schedule_id", S), ("room_class_id", S), ("room_count", L),
        ("remaining_room_cnt", L), ("num_of_people", L), ("remaining_num_of_people", L)),
}

# The ten operational tables the warehouse stages (the member master and the
# holiday calendar feed only the marts).
SOURCE_TABLES = (
    "ships", "room_class_masters", "ship_room_classes", "ports", "routes",
    "sections", "schedules", "reservations", "reservation_details", "inventories",
)

# All tables that the joined tables and marts are made from.
MODEL_TABLES = (*SOURCE_TABLES, "passengers", "holidays")

FARE_TYPE_SCHEMA = _schema(
    ("room_class_id", S), ("room_class_name", S), ("fare", L),
    ("is_unit_rate", B), ("description", S))
