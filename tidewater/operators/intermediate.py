"""Joined and derived tables built from the staging layer.

All joins are inner equi-joins on trimmed IDs: unmatched rows vanish and
repeated matches multiply, as in the warehouse's own definitions. Join
algorithms are left to Spark: small dimension tables fall under the
broadcast threshold (a size check made by the planner, with sort-merge
joins beyond it), and adaptive execution re-plans from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import (
    audit_timestamp,
    date_diff,
    member_flag,
    rate,
    sold_out_flag,
    sold_quantity,
)

VESSEL_SCHEDULE_COLUMNS = [
    "schedule_id", "ship_id", "ship_name", "departure_date", "departure_time",
    "departure_day_of_week", "arrival_date", "arrival_time", "arrival_day_of_week",
    "dep_section_seq", "arr_section_seq", "dep_port_name", "arr_port_name",
    "travel_time_minutes", "updated_at",
]

RESERVATION_COMBINED_COLUMNS = [
    "reservation_id", "detail_id", "schedule_id", "reservation_date",
    "reservation_day_of_week", "ship_id", "ship_name", "departure_date",
    "departure_day_of_week", "arrival_date", "arrival_day_of_week", "dep_port_name",
    "arr_port_name", "lead_time", "passenger_id", "is_member_flg", "reservation_name",
    "passenger_type", "room_class_id", "room_class_name", "applied_fare", "updated_at",
]


def int_vessel_schedules(stg_schedules: DataFrame, stg_sections: DataFrame,
                         stg_ports: DataFrame, stg_ships: DataFrame,
                         as_of=None, keep_keys: bool = False) -> DataFrame:
    """One wide row per sailing and matching leg, port pair and ship.

    With ``keep_keys`` the sailing's route and port IDs are appended, for
    marts that group by route without joining the timetable again.
    """
    s = stg_schedules.alias("s")
    sec = stg_sections.alias("sec")
    dp = stg_ports.select(F.col("port_id").alias("dp_id"), F.col("port_name").alias("dep_port_name"))
    ap = stg_ports.select(F.col("port_id").alias("ap_id"), F.col("port_name").alias("arr_port_name"))
    sh = stg_ships.select(F.col("ship_id").alias("sh_id"), "ship_name")
    joined = (
        s.join(sec, (F.col("s.route_id") == F.col("sec.route_id"))
               & (F.col("s.departure_port_id") == F.col("sec.departure_port_id"))
               & (F.col("s.arrival_port_id") == F.col("sec.arrival_port_id")))
        .join(dp, F.col("s.departure_port_id") == F.col("dp_id"))
        .join(ap, F.col("s.arrival_port_id") == F.col("ap_id"))
        .join(sh, F.col("s.ship_id") == F.col("sh_id"))
    )
    return joined.select(
        F.col("s.schedule_id").alias("schedule_id"),
        F.col("s.ship_id").alias("ship_id"),
        "ship_name",
        "s.departure_date", "s.departure_time", "s.departure_day_of_week",
        "s.arrival_date", "s.arrival_time", "s.arrival_day_of_week",
        "sec.dep_section_seq", "sec.arr_section_seq",
        "dep_port_name", "arr_port_name",
        "sec.travel_time_minutes",
        audit_timestamp(as_of).alias("updated_at"),
        *([F.col("s.route_id").alias("route_id"),
           F.col("s.departure_port_id").alias("departure_port_id"),
           F.col("s.arrival_port_id").alias("arrival_port_id")] if keep_keys else []),
    )


def ticket_sailings(stg_schedules: DataFrame, vessel_schedules: DataFrame) -> DataFrame:
    """What tickets take from their sailing: the timetable's dates and route, and ship and port names.

    Builds store this small table, so that Spark knows its size when it joins the tickets.
    """
    return stg_schedules.select(
        F.col("schedule_id").alias("sid"), F.col("route_id").alias("s_route_id"),
        "departure_date", "departure_day_of_week", "arrival_date", "arrival_day_of_week",
    ).join(vessel_schedules.select(
        F.col("schedule_id").alias("sid"), F.col("ship_id").alias("v_ship_id"),
        "ship_name", "dep_port_name", "arr_port_name"), "sid")


def int_reservation_combined(stg_reservations: DataFrame, stg_reservation_details: DataFrame,
                             sailings: DataFrame, stg_room_class_masters: DataFrame, as_of=None,
                             keep_route: bool = False) -> DataFrame:
    """One wide row per ticket and matching booking, sailing and cabin class.

    ``sailings`` comes from :func:`ticket_sailings`. With ``keep_route`` the staged
    timetable's ``route_id`` is appended.

    Tickets meet their sailing in one join, which is a broadcast if the sailings are small.
    The booking join comes last. It looks bookings up in a hash table for each part of the data,
    as sorting the wide ticket rows for it takes several times the memory. It leaves the rows hash-partitioned by ``reservation_id``,
    which a following de-duplication by ticket key reuses without another shuffle.
    """
    classes = stg_room_class_masters.select(
        F.col("room_class_id").alias("cid"), "room_class_name")
    bookings = stg_reservations.select(
        F.col("reservation_id").alias("bid"), "reservation_date",
        "reservation_day_of_week", "reservation_name")
    t = stg_reservation_details
    joined = (
        t.join(sailings, t.schedule_id == F.col("sid"))
        .join(classes, t.room_class_id == F.col("cid"))
        .join(bookings.hint("shuffle_hash"), t.reservation_id == F.col("bid"))
    )
    return joined.select(
        t.reservation_id, t.detail_id, t.schedule_id,
        "reservation_date", "reservation_day_of_week",
        F.col("v_ship_id").alias("ship_id"), "ship_name",
        "departure_date", "departure_day_of_week", "arrival_date", "arrival_day_of_week",
        "dep_port_name", "arr_port_name",
        date_diff("departure_date", "reservation_date", "day").alias("lead_time"),
        t.passenger_id,
        member_flag(t.passenger_id).alias("is_member_flg"),
        "reservation_name", t.passenger_type, t.room_class_id, "room_class_name",
        t.applied_fare,
        audit_timestamp(as_of).alias("updated_at"),
        *([F.col("s_route_id").alias("route_id")] if keep_route else []),
    )


def int_daily_inventory_metrics(stg_inventories: DataFrame, as_of=None) -> DataFrame:
    """Sold rooms and berths, utilization to four places and the sold-out flag."""
    sold_rooms = sold_quantity("room_count", "remaining_room_cnt")
    sold_people = sold_quantity("num_of_people", "remaining_num_of_people")
    return stg_inventories.select(
        "schedule_id", "room_class_id",
        "room_count", "remaining_room_cnt", sold_rooms.alias("sold_room_cnt"),
        "num_of_people", "remaining_num_of_people", sold_people.alias("sold_num_of_people"),
        rate(sold_rooms, "room_count").alias("room_utilization_rate"),
        rate(sold_people, "num_of_people").alias("people_utilization_rate"),
        sold_out_flag("remaining_room_cnt").alias("is_sold_out"),
        audit_timestamp(as_of).alias("updated_at"),
    )


def lead_time_units(reservation_combined: DataFrame) -> DataFrame:
    """Booking lead time of each ticket in days, weeks, months, quarters and years."""
    end, start = "departure_date", "reservation_date"
    return reservation_combined.select(
        "reservation_id", "detail_id",
        date_diff(end, start, "day").alias("lead_days"),
        date_diff(end, start, "week").alias("lead_weeks"),
        date_diff(end, start, "month").alias("lead_months"),
        date_diff(end, start, "quarter").alias("lead_quarters"),
        date_diff(end, start, "year").alias("lead_years"),
    )
