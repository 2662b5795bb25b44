"""Star-schema marts: ticket sales fact, voyage fact and passenger dimension.

Tickets are aggregated to the grain of their join partner before joining
(per sailing for the voyage fact, per passenger for the dimension), so the
large fact never shuffles against a dimension row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import (
    age_band,
    date_diff,
    day_of_week,
    is_identified,
    is_weekend_day,
    member_flag,
    month_start,
    one_row_per_key,
    spread,
    trim_key,
)

TICKET_SALES_COLUMNS = [
    "reservation_id", "detail_id", "schedule_id", "ship_id", "route_name",
    "room_class_name", "applied_fare", "lead_time", "reservation_date", "departure_date",
    "passenger_type", "departure_day_of_week", "is_weekend", "passenger_id", "is_member_flg",
]

VOYAGE_COLUMNS = [
    "schedule_id", "ship_id", "ship_name", "route_id", "route_name", "sailing_number",
    "departure_date", "departure_time", "departure_day_of_week", "is_holiday", "capacity",
    "booked_passengers", "load_factor_pct", "sell_through_speed",
]

# Published facts have this column too, the first day of the month, and a folder for each value.
MONTH = "departure_month"

DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Columns, in order, that decide which of several rows of a ticket key the
# fact keeps (the smallest, NULLs first). Only columns the fact is made from take
# part, so neither long texts such as booking names nor what follows from other
# columns, such as weekdays, enters the shuffles.
TICKET_CHOICE_ORDER = [
    "schedule_id", "reservation_date", "ship_id", "departure_date", "passenger_id",
    "passenger_type", "room_class_name", "applied_fare", "route_id",
]


def route_names(stg_routes: DataFrame) -> DataFrame:
    """One name per trimmed route ID (route IDs are declared unique)."""
    return stg_routes.select("route_id", "route_name").dropDuplicates(["route_id"])


def fct_ticket_sales(combined_with_route: DataFrame, stg_routes: DataFrame, by_month: bool = False) -> DataFrame:
    """One row per ticket key, with the route name of its sailing.

    ``combined_with_route`` is the per-ticket table carrying the sailing's
    ``route_id``. Rows sharing a ticket key collapse to one; the combined
    table is already partitioned by ``reservation_id``, so this adds no
    shuffle, and the route lookup is a join to a small dimension.

    With ``by_month`` the tickets of a departure month are brought together for storing,
    before the columns that follow from others are added, and the month is appended.
    """
    keys = ["reservation_id", "detail_id"]
    tickets = one_row_per_key(combined_with_route.select(*keys, *TICKET_CHOICE_ORDER), keys)
    if by_month:
        tickets = tickets.withColumn(MONTH, month_start("departure_date")).hint("rebalance", MONTH)
    weekday = day_of_week("departure_date")
    return tickets.join(route_names(stg_routes), "route_id", "left").select(
        "reservation_id", "detail_id", "schedule_id", "ship_id", "route_name",
        "room_class_name", "applied_fare",
        date_diff("departure_date", "reservation_date", "day").alias("lead_time"), "reservation_date",
        "departure_date", "passenger_type", weekday.alias("departure_day_of_week"),
        is_weekend_day(weekday).alias("is_weekend"),
        "passenger_id", member_flag("passenger_id").alias("is_member_flg"), *([MONTH] if by_month else []),
    )


def fct_voyage_performance(vessel_with_keys: DataFrame, ticket_sales: DataFrame,
                           stg_ships: DataFrame, stg_routes: DataFrame,
                           holidays: DataFrame) -> DataFrame:
    """One row per sailing: slot, calendar flags, capacity, bookings and load."""
    sailings = one_row_per_key(vessel_with_keys, ["schedule_id"]).select(
        "schedule_id", "ship_id", "ship_name", "route_id", "departure_port_id",
        "departure_date", "departure_time", "departure_day_of_week")
    per_sailing = ticket_sales.groupBy("schedule_id").agg(
        F.count(F.lit(1)).alias("booked"), F.max("lead_time").alias("max_lead"))
    capacity = stg_ships.select(
        F.col("ship_id").alias("cap_ship_id"), "max_passenger_capacity"
    ).dropDuplicates(["cap_ship_id"])
    holiday_dates = holidays.select(F.col("holiday_date").alias("departure_date")).distinct() \
        .withColumn("is_holiday", F.lit(True))
    slot = Window.partitionBy("route_id", "departure_port_id", "departure_date") \
        .orderBy("departure_time", "schedule_id")
    joined = (sailings
              .join(per_sailing, "schedule_id", "left")
              .join(capacity, F.col("ship_id") == F.col("cap_ship_id"), "left")
              .join(route_names(stg_routes), "route_id", "left")
              .join(holiday_dates, "departure_date", "left"))
    booked = F.coalesce(F.col("booked"), F.lit(0)).cast("long")
    cap = F.col("max_passenger_capacity")
    return joined.select(
        "schedule_id", "ship_id", "ship_name", "route_id", "route_name",
        F.row_number().over(slot).cast("long").alias("sailing_number"),
        "departure_date", "departure_time", "departure_day_of_week",
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
        cap.alias("capacity"),
        booked.alias("booked_passengers"),
        F.when(cap != 0, booked * 100.0 / cap).alias("load_factor_pct"),
        F.when(F.col("booked").isNull(), F.lit(0.0)).otherwise(
            booked / (F.greatest(F.col("max_lead"), F.lit(0)) + 1)).alias("sell_through_speed"),
    )


def passenger_master_clean(passengers: DataFrame) -> DataFrame:
    """One row per trimmed member number, merging repeated member rows."""
    pid = trim_key("passenger_id")
    return (passengers.select(pid.alias("passenger_id"), "gender", "residence", "birth_date")
            .where(is_identified("passenger_id"))
            .groupBy("passenger_id")
            .agg(F.min("gender").alias("gender"), F.min("residence").alias("residence"),
                 F.min("birth_date").alias("birth_date"), F.count(F.lit(1)).alias("rows")))


def dim_passengers(ticket_sales: DataFrame, passengers: DataFrame,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per identified passenger: demographics, boardings, usual route and value.

    Tickets are first reduced to one row per passenger, sailing and route, so a member number
    that holds a large share of tickets is combined before its rows meet. All measures are then
    taken where a passenger's rows are together, without moving them again.
    """
    trips = spread(ticket_sales.where(is_identified("passenger_id"))
                   .groupBy("passenger_id", "schedule_id", "route_name").agg(
                       F.count(F.lit(1)).alias("n"), F.min("departure_date").alias("first"),
                       F.max("departure_date").alias("latest"), F.sum("applied_fare").alias("fare")),
                   "passenger_id")
    # A sailing counts once for a passenger, even if its tickets name several routes.
    nth = F.row_number().over(Window.partitionBy("passenger_id", "schedule_id").orderBy("route_name"))
    by_route = trips.withColumn("boarding", (F.col("schedule_id").isNotNull() & (nth == 1)).cast("long")).groupBy(
        "passenger_id", "route_name").agg(
        F.sum("boarding").alias("boardings"), F.sum("n").alias("n"), F.min("first").alias("first"),
        F.max("latest").alias("latest"), F.sum("fare").alias("fare"))
    most = F.when(F.col("route_name").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), "route_name"))
    travel = by_route.groupBy("passenger_id").agg(
        F.sum("boardings").alias("boardings"), F.min("first").alias("first_boarding_date"),
        F.max("latest").alias("latest_boarding_date"), F.sum("fare").alias("total_fare"),
        F.min(most)["route_name"].alias("usual_route"))
    master = passenger_master_clean(passengers).drop("rows")
    return travel.join(master, "passenger_id", "left").select(
        "passenger_id", "gender", "residence",
        F.col("boardings").cast("long").alias("boardings"),
        "first_boarding_date", "latest_boarding_date", "usual_route",
        age_band("birth_date", as_of).alias("age_band"),
        F.col("total_fare").cast("long").alias("total_fare"),
        (F.col("total_fare") / F.col("boardings")).cast("double").alias("avg_ltv"),
    )
