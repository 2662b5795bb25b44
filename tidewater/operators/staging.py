"""Staging layer: one cleaned row per raw row.

Every staging model is a single projection, so it adds no shuffle and fuses
into the scan's code-generated stage. IDs lose their padding; nothing is
filtered and repeated rows stay, so row counts equal the raw tables'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import OTHER_PASSENGER_TYPE_CODE, PASSENGER_TYPE_CODES, spread, trim_key_sql


def _keys(*columns: str) -> dict[str, str]:
    return {c: trim_key_sql(c) for c in columns}


def _as_stored(*columns: str) -> dict[str, str]:
    return {c: c for c in columns}


def _weekday(c: str) -> str:
    return f"date_format(CAST({c} AS DATE), 'EEEE')"


def _moment(event: str) -> dict[str, str]:
    """Date, zone-less datetime and weekday of a timetable time."""
    time = f"{event}_time"
    return {f"{event}_date": f"CAST({time} AS DATE)", time: f"CAST({time} AS TIMESTAMP_NTZ)",
            f"{event}_day_of_week": _weekday(time)}


_PASSENGER_CODE = "CASE " + " ".join(
    f"WHEN passenger_type = '{label}' THEN '{code}'" for label, code in PASSENGER_TYPE_CODES.items()
) + f" ELSE '{OTHER_PASSENGER_TYPE_CODE}' END"

# Columns of each staging model, as SQL over its raw table. DataFrames and catalogue views share them.
COLUMNS: dict[str, dict[str, str]] = {
    "stg_ships": _keys("ship_id") | _as_stored(
        "ship_name", "length", "width", "gross_tonnage", "service_speed", "max_passenger_capacity", "start_date",
        "end_date"),
    "stg_room_class_masters": _keys("room_class_id") | _as_stored("room_class_name", "capacity_per_room", "description"),
    "stg_ship_room_classes": _keys("ship_id", "room_class_id") | _as_stored(
        "room_count", "capacity_per_room", "total_occupancy"),
    "stg_ports": _keys("port_id") | _as_stored("port_name"),
    "stg_routes": _keys("route_id") | _as_stored("route_name", "is_active"),
    "stg_sections": _keys("route_id") | _as_stored("dep_section_seq", "arr_section_seq") | _keys(
        "departure_port_id", "arrival_port_id") | _as_stored("travel_time_minutes"),
    "stg_schedules": _keys("schedule_id", "ship_id", "route_id", "departure_port_id", "arrival_port_id")
    | _moment("departure") | _moment("arrival"),
    "stg_reservations": _keys("reservation_id") | _as_stored(
        "reservation_name", "reservation_email", "reservation_date") | {
        "reservation_day_of_week": _weekday("reservation_date")},
    "stg_reservation_details": _keys("reservation_id", "detail_id", "schedule_id", "passenger_id") | {
        "passenger_type": "passenger_type", "passenger_type_code": _PASSENGER_CODE} | _keys("ship_id", "room_class_id") | {
        # Halves round away from zero.
        "applied_fare": "CAST(round(CAST(applied_fare AS DECIMAL(38, 3)), 0) AS BIGINT)"},
    "stg_inventories": _keys("schedule_id", "room_class_id") | _as_stored(
        "room_count", "remaining_room_cnt", "num_of_people", "remaining_num_of_people"),
}


def select_list(model: str) -> list[str]:
    """The columns of a staging model, each as SQL with its name."""
    return [f"{sql} AS {name}" for name, sql in COLUMNS[model].items()]


def stg_ships(ships: DataFrame) -> DataFrame:
    """Fleet master with ship IDs trimmed."""
    return ships.selectExpr(*select_list("stg_ships"))


def stg_room_class_masters(classes: DataFrame) -> DataFrame:
    """Cabin class master with class IDs trimmed."""
    return classes.selectExpr(*select_list("stg_room_class_masters"))


def stg_ship_room_classes(layout: DataFrame) -> DataFrame:
    """Cabin layout per ship; total occupancy is kept as entered."""
    return layout.selectExpr(*select_list("stg_ship_room_classes"))


def stg_ports(ports: DataFrame) -> DataFrame:
    """Port list with IDs trimmed; names keep their padding."""
    return ports.selectExpr(*select_list("stg_ports"))


def stg_routes(routes: DataFrame) -> DataFrame:
    """Route list with IDs trimmed; inactive routes stay."""
    return routes.selectExpr(*select_list("stg_routes"))


def stg_sections(sections: DataFrame) -> DataFrame:
    """Directed legs of each route with route and port IDs trimmed."""
    return sections.selectExpr(*select_list("stg_sections"))


def stg_schedules(schedules: DataFrame) -> DataFrame:
    """Timetable: IDs trimmed; each time split into date, datetime and weekday."""
    return schedules.selectExpr(*select_list("stg_schedules"))


def stg_reservations(reservations: DataFrame) -> DataFrame:
    """Booking headers: ID trimmed, booking weekday added."""
    return reservations.selectExpr(*select_list("stg_reservations"))


def stg_reservation_details(details: DataFrame) -> DataFrame:
    """Tickets: six IDs trimmed, passenger type coded, fare rounded to whole yen."""
    return details.selectExpr(*select_list("stg_reservation_details"))


def stg_inventories(inventories: DataFrame) -> DataFrame:
    """Cabin stock per sailing and class with IDs trimmed; counts as stored."""
    return inventories.selectExpr(*select_list("stg_inventories"))


def stg_deduplicate(df: DataFrame, keys: list[str] | None = None,
                    order_by: list | None = None) -> DataFrame:
    """Drop repeated rows.

    Without ``keys``, exact copies (all columns equal, NULL equal to NULL)
    collapse to one. With ``keys``, one row per key survives: the first by
    ``order_by`` when given, otherwise any. Few rows are copies,
    so exact ones are compared after the shuffle only: a task that reads a large file would
    hold most of its rows in memory to find hardly any.
    """
    if keys is None:
        return spread(df, *df.columns).dropDuplicates()
    if order_by is None:
        return df.dropDuplicates(keys)
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def stg_timezone_adjust(df: DataFrame, columns: list[str], from_tz: str = "UTC",
                        to_tz: str = "Asia/Tokyo") -> DataFrame:
    """Re-express zone-less wall-clock times from one zone in another."""
    out = {c: F.convert_timezone(F.lit(from_tz), F.lit(to_tz), F.col(c).cast("timestamp_ntz"))
           for c in columns}
    return df.withColumns(out)
