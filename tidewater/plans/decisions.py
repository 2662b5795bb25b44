"""Reports behind decisions on ships, stock and campaigns, from published facts and event histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import is_identified, month_start, spread, trim_key

TICKET_KEY = ["reservation_id", "detail_id"]
CLASS_KEY = ["schedule_id", "room_class_id"]


def ticket_outcomes(ticket_statuses: DataFrame) -> DataFrame:
    """What became of each ticket in the status log: boarded, or cancelled last.

    A boarding counts whatever is logged beside it. Otherwise the latest rows decide, so a
    ticket that was reinstated after it was cancelled is neither. Repeated rows change nothing.
    """
    status = F.upper(trim_key("status"))
    return ticket_statuses.groupBy(*[trim_key(k).alias(k) for k in TICKET_KEY]).agg(
        F.max(status == "BOARDED").alias("boarded"),
        F.max(F.struct("status_time", (status == "CANCELLED").alias("cancelled")))["cancelled"].alias("cancelled"))


def voyage_attendance(voyages: DataFrame, tickets: DataFrame, ticket_statuses: DataFrame) -> DataFrame:
    """Passengers boarded, cancelled and absent per sailing, and the load by people carried."""
    boarded, cancelled = (F.coalesce(c, F.lit(False)) for c in ("boarded", "cancelled"))
    counts = (tickets.select(*TICKET_KEY, "schedule_id").join(ticket_outcomes(ticket_statuses), TICKET_KEY, "left")
              .groupBy("schedule_id").agg(
                  F.count_if(boarded).alias("boarded"), F.count_if(~boarded & cancelled).alias("cancelled"),
                  F.count_if(~boarded & ~cancelled).alias("no_shows")))
    sailings = voyages.select("schedule_id", "capacity", "booked_passengers").join(counts, "schedule_id", "left").fillna(
        0, ["boarded", "cancelled", "no_shows"])
    return sailings.select(
        "*", F.try_divide(F.col("boarded") * 100.0, "capacity").alias("actual_load_factor_pct"),
        F.try_divide(F.col("no_shows").cast("double"), F.col("boarded") + F.col("no_shows")).alias("no_show_rate"))


def stock_sell_through(inventory_snapshots: DataFrame) -> DataFrame:
    """How fast each sailing's cabin classes sell, in berths a day, and when they sell fastest.

    The pace is measured between neighbouring snapshots, whatever lies between them in days.
    All steps work within one class of a sailing, so the history is shuffled once.
    """
    left = F.col("remaining_num_of_people")
    stock = (inventory_snapshots.where(left.isNotNull())
             .select("snapshot_date", *[trim_key(k).alias(k) for k in CLASS_KEY], left.alias("berths"))
             .repartition(*CLASS_KEY).groupBy(*CLASS_KEY, "snapshot_date").agg(F.min("berths").alias("berths")))
    dates = Window.partitionBy(*CLASS_KEY).orderBy("snapshot_date")
    pace = (F.lag("berths").over(dates) - F.col("berths")) / F.datediff(
        "snapshot_date", F.lag("snapshot_date").over(dates))
    speed = F.try_divide(F.col("berths_sold").cast("double"), F.datediff("last_snapshot_date", "first_snapshot_date"))
    return (stock.withColumn("pace", pace).groupBy(*CLASS_KEY).agg(
        F.min("snapshot_date").alias("first_snapshot_date"), F.max("snapshot_date").alias("last_snapshot_date"),
        (F.min_by("berths", "snapshot_date") - F.max_by("berths", "snapshot_date")).alias("berths_sold"),
        # The earliest date of the largest pace; a class's first snapshot has none.
        F.min(F.when(F.col("pace").isNotNull(), F.struct((-F.col("pace")).alias("slowness"), "snapshot_date"))).alias("peak"))
        .select(*CLASS_KEY, "first_snapshot_date", "last_snapshot_date", "berths_sold", speed.alias("sell_through_speed"),
                (-F.col("peak.slowness")).alias("peak_speed"), F.col("peak.snapshot_date").alias("peak_date")))


def campaign_cost_effectiveness(tickets: DataFrame, campaigns: DataFrame, coupon_uses: DataFrame) -> DataFrame:
    """What each campaign brought in for its cost, and the new passengers that it won.

    A booking with coupons of two campaigns counts for both. The cost of a campaign is counted
    once, however many bookings it has, and the discounts paid back are added to it.
    """
    coupons = coupon_uses.select(*[trim_key(k).alias(k) for k in ("campaign_id", "reservation_id")],
                                 "discount_amount").distinct()
    costs = campaigns.groupBy(trim_key("campaign_id").alias("campaign_id")).agg(F.max("campaign_cost").alias("cost"))
    discounts = coupons.groupBy("campaign_id").agg(F.sum("discount_amount").alias("discounts"))
    sold = coupons.select("campaign_id", "reservation_id").distinct().join(tickets, "reservation_id")
    sales = sold.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("tickets"), F.sum("applied_fare").alias("revenue"))

    travels = tickets.where(is_identified("passenger_id")).groupBy("passenger_id").agg(
        F.min("departure_date").alias("first_date"), F.max("departure_date").alias("last_date"))
    won = (sold.where(is_identified("passenger_id")).groupBy("campaign_id", "passenger_id")
           .agg(F.min("departure_date").alias("first_date")).join(travels, ["passenger_id", "first_date"])
           .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("new_passengers"),
                                       F.count_if(F.col("last_date") > F.col("first_date")).alias("returned_passengers")))
    total = F.col("cost") + F.coalesce("discounts", F.lit(0))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (costs.join(discounts, "campaign_id", "left").join(sales, "campaign_id", "left").join(won, "campaign_id", "left")
            .select("campaign_id", number("tickets"), number("revenue"), total.alias("total_cost"),
                    F.try_divide(F.coalesce("revenue", F.lit(0)).cast("double"), total).alias("revenue_per_cost"),
                    number("new_passengers"), number("returned_passengers")))


def ship_rightsizing(voyages: DataFrame, stg_ships: DataFrame) -> DataFrame:
    """The smallest ship in service that would have carried a timetable slot's passengers on every sailing.

    Slots and ships are sorted together by size, largest first, and each slot takes the last
    ship before it. Both are small: the timetable's slots, and the fleet.
    """
    slot = ["route_name", "departure_day_of_week", "sailing_number"]
    slots = voyages.groupBy(*slot).agg(
        F.count(F.lit(1)).alias("sailings"), F.max("booked_passengers").alias("max_booked"),
        F.min(F.when(F.col("capacity") > 0, F.col("capacity"))).alias("smallest_capacity"))
    ships = stg_ships.where("end_date IS NULL AND max_passenger_capacity > 0").select(
        F.col("max_passenger_capacity").alias("size"), F.struct("ship_id", "max_passenger_capacity").alias("ship"))
    both = slots.withColumn("size", F.col("max_booked")).unionByName(ships, allowMissingColumns=True)
    by_size = Window.orderBy(F.desc("size"), F.col("ship").isNull(), F.desc("ship.ship_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("fits", F.last("ship", ignorenulls=True).over(by_size)).where("ship IS NULL")
    capacity = F.col("fits.max_passenger_capacity")
    return found.select(
        *slot, "sailings", "max_booked", "smallest_capacity", F.col("fits.ship_id").alias("suggested_ship_id"),
        capacity.alias("suggested_capacity"),
        F.coalesce(capacity < F.col("smallest_capacity"), F.lit(False)).alias("can_downsize"))


def cabin_class_mix(tickets: DataFrame) -> DataFrame:
    """Share of tickets and revenue of each cabin class, by route and departure month."""
    month = ["route_name", "departure_month"]
    sold = tickets.groupBy("route_name", month_start("departure_date").alias("departure_month"), "room_class_name").agg(
        F.count(F.lit(1)).alias("tickets"), F.coalesce(F.sum("applied_fare"), F.lit(0)).cast("long").alias("revenue"))
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.sum(c).over(Window.partitionBy(*month)))
    return sold.select("*", share("tickets").alias("ticket_share"), share("revenue").alias("revenue_share"))


def ship_berth_utilization(stg_inventories: DataFrame, stg_schedules: DataFrame, first, last) -> DataFrame:
    """Sold berths against cabin berths per ship and class, for departures from ``first`` to ``last``."""
    sailings = stg_schedules.where(F.col("departure_date").between(F.lit(first), F.lit(last))).select(
        "schedule_id", "ship_id").distinct()
    stock = stg_inventories.distinct().where("remaining_num_of_people IS NOT NULL").join(sailings, "schedule_id")
    used = stock.groupBy("ship_id", "room_class_id").agg(
        F.count_distinct("schedule_id").alias("sailings"), F.sum("num_of_people").alias("berths"),
        F.sum(F.col("num_of_people") - F.col("remaining_num_of_people")).alias("sold_berths"))
    return used.withColumn("utilization", F.try_divide(F.col("sold_berths").cast("double"), "berths"))


def no_show_candidates(stg_reservations: DataFrame, stg_reservation_details: DataFrame, stg_schedules: DataFrame
                       ) -> DataFrame:
    """Bookings made after all their sailings had left: data-entry errors or refunds.

    A ticket without a known sailing rules its booking out. Tickets are brought together by
    booking and reduced to one row for each before they meet the booking dates.
    """
    left = stg_schedules.groupBy("schedule_id").agg(F.max("departure_date").alias("departed"))
    tickets = stg_reservation_details.join(left, "schedule_id", "left").select(
        "reservation_id", "detail_id", "applied_fare", "departed")
    held = spread(tickets, "reservation_id").groupBy("reservation_id").agg(
        F.max("departed").alias("last_departure_date"), F.count_distinct("detail_id").alias("tickets"),
        F.coalesce(F.max(F.col("applied_fare") < 0), F.lit(False)).alias("has_refund"),
        F.max(F.col("departed").isNull()).alias("unknown")).where("NOT unknown")
    bookings = stg_reservations.select("reservation_id", "reservation_date")
    booked = spread(bookings, "reservation_id").groupBy("reservation_id").agg(F.min("reservation_date").alias("booking_date"))
    return booked.join(held, "reservation_id").where("last_departure_date < booking_date").select(
        "reservation_id", "booking_date", "last_departure_date", "tickets", "has_refund")
