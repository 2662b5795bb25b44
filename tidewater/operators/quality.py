"""Data-quality checks and audits over raw and staged tables.

Checks scan each table once and return small report DataFrames. Where a
report needs a join between two large tables, the child side is first
aggregated to one row per key, so a key held by a large share of rows (the
tour-operator account, for one) is combined map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import one_row_per_key, spread, trim_key
from tidewater.operators.staging import select_list

# Raw columns each source declares mandatory (33 in all).
NOT_NULL_COLUMNS: dict[str, list[str]] = {
    "ships": ["ship_id", "ship_name"],
    "room_class_masters": ["room_class_id", "room_class_name"],
    "ship_room_classes": ["ship_id", "room_class_id"],
    "ports": ["port_id", "port_name"],
    "routes": ["route_id", "route_name", "is_active"],
    "sections": ["route_id", "dep_section_seq", "arr_section_seq",
                 "departure_port_id", "arrival_port_id"],
    "schedules": ["schedule_id", "ship_id", "route_id", "departure_port_id",
                  "arrival_port_id", "departure_time", "arrival_time"],
    "reservations": ["reservation_id", "reservation_name", "reservation_date"],
    "reservation_details": ["reservation_id", "detail_id", "schedule_id", "ship_id",
                            "room_class_id"],
    "inventories": ["schedule_id", "room_class_id"],
}

# Raw ID columns each source declares unique (6 in all).
UNIQUE_COLUMNS: dict[str, list[str]] = {
    "ships": ["ship_id"],
    "room_class_masters": ["room_class_id"],
    "ports": ["port_id"],
    "routes": ["route_id"],
    "schedules": ["schedule_id"],
    "reservations": ["reservation_id"],
}

REPORT_COLUMNS = ["table_name", "column_name", "failures"]


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Rows where each column is NULL, one report row per column, one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], columns, "column_name", "failures")
    return stacked.select(F.lit(table).alias("table_name"), "column_name",
                          F.col("failures").cast("long").alias("failures"))


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` stored in more than one row."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1))
    return repeated.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failures")


def not_null_report(raw, tables=None) -> DataFrame:
    """All declared not-null tests over the raw tables."""
    tables = [t for t in NOT_NULL_COLUMNS if tables is None or t in tables]
    return reduce(DataFrame.unionByName,
                  [check_not_null(raw[t], t, NOT_NULL_COLUMNS[t]) for t in tables])


def unique_report(raw, tables=None) -> DataFrame:
    """All declared uniqueness tests over the raw tables."""
    parts = [check_unique(raw[t], t, c) for t, cols in UNIQUE_COLUMNS.items()
             if tables is None or t in tables for c in cols]
    return reduce(DataFrame.unionByName, parts)


def failed_tables(not_null: DataFrame, unique: DataFrame) -> set[str]:
    """Tables with at least one failing test (a small report, collected)."""
    rows = (not_null.unionByName(unique).where(F.col("failures") > 0)
            .select("table_name").distinct().collect())
    return {r["table_name"] for r in rows}


# Relations the joins rely on: child table and key columns, parent table and key columns.
RELATIONS = [
    ("ticket_booking", "reservation_details", ["reservation_id"], "reservations", ["reservation_id"]),
    ("ticket_sailing", "reservation_details", ["schedule_id"], "schedules", ["schedule_id"]),
    ("ticket_class", "reservation_details", ["room_class_id"], "room_class_masters", ["room_class_id"]),
    ("ticket_passenger", "reservation_details", ["passenger_id"], "passengers", ["passenger_id"]),
    ("ticket_ship", "reservation_details", ["ship_id"], "ships", ["ship_id"]),
    ("sailing_ship", "schedules", ["ship_id"], "ships", ["ship_id"]),
    ("sailing_section", "schedules", ["route_id", "departure_port_id", "arrival_port_id"],
     "sections", ["route_id", "departure_port_id", "arrival_port_id"]),
    ("sailing_departure_port", "schedules", ["departure_port_id"], "ports", ["port_id"]),
    ("sailing_arrival_port", "schedules", ["arrival_port_id"], "ports", ["port_id"]),
    ("inventory_sailing", "inventories", ["schedule_id"], "schedules", ["schedule_id"]),
    ("inventory_class", "inventories", ["room_class_id"], "room_class_masters", ["room_class_id"]),
    ("layout_ship", "ship_room_classes", ["ship_id"], "ships", ["ship_id"]),
    ("section_route", "sections", ["route_id"], "routes", ["route_id"]),
]


# Parents with about as many keys as their children have rows. All others have few keys.
MANY_KEYS = {"reservations", "passengers"}


def orphan_report(relation: str, child: DataFrame, child_keys: list[str],
                  parent: DataFrame, parent_keys: list[str], many_keys: bool = False) -> DataFrame:
    """Child rows, rows with a NULL or blank key, and rows whose key has no parent.

    The child is reduced to one row per trimmed key with its row count before
    it meets the parent's distinct keys, so the join is key-to-key and a hot
    key costs one row. With ``many_keys`` that would hold most rows in memory to
    combine few of them, so rows are looked up in a hash table of the parent's keys instead.
    """
    names = [f"k{i}" for i in range(len(child_keys))]
    keyed = child.select([trim_key(c).alias(n) for c, n in zip(child_keys, names)])
    parents = parent.select([trim_key(c).alias(n) for c, n in zip(parent_keys, names)])
    blank = reduce(lambda a, b: a | b, [F.col(n).isNull() | (F.col(n) == "") for n in names])
    if many_keys:
        orphans = keyed.where(~blank).join(parents.hint("shuffle_hash"), names, "left_anti")
        counts = keyed.agg(F.count(F.lit(1)).alias("child_rows"), F.count_if(blank).alias("null_keys")).crossJoin(
            orphans.agg(F.count(F.lit(1)).alias("orphan_rows")))
    else:
        per_key = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
        counts = per_key.join(parents.distinct().withColumn("found", F.lit(True)), names, "left").agg(
            F.sum("n").alias("child_rows"),
            F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("null_keys"),
            F.sum(F.when(~blank & F.col("found").isNull(), F.col("n")).otherwise(0)).alias("orphan_rows"))
    return counts.select(F.lit(relation).alias("relation"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("child_rows", "null_keys", "orphan_rows")])


def referential_integrity_report(raw) -> DataFrame:
    """Orphan counts for every relation between the raw tables."""
    return reduce(DataFrame.unionByName, [
        orphan_report(name, raw[ct], ck, raw[pt], pk, pt in MANY_KEYS) for name, ct, ck, pt, pk in RELATIONS])


REQUIRED_TICKET_KEYS = ["reservation_id", "detail_id", "schedule_id", "ship_id", "room_class_id"]


def screen_tickets(details: DataFrame, reservations: DataFrame, schedules: DataFrame,
                   room_classes: DataFrame) -> DataFrame:
    """Tag every raw ticket row with the first reason to quarantine it, or NULL.

    Reasons, in order: missing_required, unknown_booking, unknown_sailing,
    unknown_class, duplicate (all but one of a set of equal raw rows). The
    result carries the staged ticket columns plus ``reason``.

    Only raw columns are shuffled, and staged ones are made from them at the end. Bookings are
    joined last, by a hash table: that brings equal tickets together too, so that finding
    repeats takes no further shuffle.
    """
    raw_cols = details.columns

    def keys(df, col, name, flag):
        return df.select(trim_key(col).alias(name)).distinct().withColumn(flag, F.lit(True))

    keyed = details.select("*", trim_key("reservation_id").alias("booking"), trim_key("schedule_id").alias("sailing"),
                           trim_key("room_class_id").alias("class"))
    placed = (keyed
              .join(keys(schedules, "schedule_id", "sailing", "has_sailing"), "sailing", "left").drop("sailing")
              .join(keys(room_classes, "room_class_id", "class", "has_class"), "class", "left").drop("class"))
    tagged = spread(placed, "booking").join(
        keys(reservations, "reservation_id", "booking", "has_booking").hint("shuffle_hash"), "booking", "left")
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_TICKET_KEYS])
    copy_no = F.row_number().over(Window.partitionBy("booking", *raw_cols).orderBy(F.lit(1)))
    reason = (F.when(missing, "missing_required")
              .when(F.col("has_booking").isNull(), "unknown_booking")
              .when(F.col("has_sailing").isNull(), "unknown_sailing")
              .when(F.col("has_class").isNull(), "unknown_class")
              .when(F.col("copy_no") > 1, "duplicate"))
    return tagged.withColumn("copy_no", copy_no).select(
        *[F.expr(c) for c in select_list("stg_reservation_details")], reason.alias("reason")).select(
        "reservation_id", "detail_id", "schedule_id", "passenger_id", "passenger_type", "passenger_type_code",
        "ship_id", "room_class_id", "applied_fare", "reason")


def inventory_reconciliation(stg_inventories: DataFrame,
                             stg_reservation_details: DataFrame) -> DataFrame:
    """Berths sold according to stock against tickets held, per sailing and class.

    Each class of a sailing is brought together before its repeated tickets are dropped, which
    takes one shuffle and little memory, as a class has few tickets.
    """
    stock = (one_row_per_key(stg_inventories, ["schedule_id", "room_class_id"])
             .select("schedule_id", "room_class_id",
                     (F.col("num_of_people") - F.col("remaining_num_of_people"))
                     .alias("sold_num_of_people")))
    tickets = (spread(stg_reservation_details
                      .where(F.col("schedule_id").isNotNull() & F.col("room_class_id").isNotNull())
                      .select("schedule_id", "room_class_id", "reservation_id", "detail_id"),
                      "schedule_id", "room_class_id")
               .dropDuplicates()
               .groupBy("schedule_id", "room_class_id")
               .agg(F.count_if(F.col("reservation_id").isNotNull()
                               & F.col("detail_id").isNotNull()).alias("ticket_count")))
    joined = stock.join(tickets, ["schedule_id", "room_class_id"], "full_outer")
    count = F.coalesce(F.col("ticket_count"), F.lit(0)).cast("long")
    return joined.select(
        "schedule_id", "room_class_id", F.col("sold_num_of_people").cast("long"),
        count.alias("ticket_count"),
        (count - F.col("sold_num_of_people")).cast("long").alias("difference"))


def ship_rotation_conflicts(stg_schedules: DataFrame) -> DataFrame:
    """Consecutive sailings of a ship that leave from the wrong port or too early."""
    s = stg_schedules.dropDuplicates()
    w = Window.partitionBy("ship_id").orderBy("departure_time", "schedule_id")
    paired = s.select(
        "ship_id", "schedule_id", "arrival_port_id", "arrival_time",
        F.lead("schedule_id").over(w).alias("next_schedule_id"),
        F.lead("departure_port_id").over(w).alias("next_departure_port_id"),
        F.lead("departure_time").over(w).alias("next_departure_time"),
    ).where(F.col("next_schedule_id").isNotNull())
    port = ~F.col("next_departure_port_id").eqNullSafe(F.col("arrival_port_id"))
    overlap = F.coalesce(F.col("next_departure_time") < F.col("arrival_time"), F.lit(False))
    conflict = (F.when(port & overlap, "both").when(port, "port").when(overlap, "overlap"))
    return (paired.withColumn("conflict", conflict).where(F.col("conflict").isNotNull())
            .select("ship_id", "schedule_id", "next_schedule_id", "conflict"))


def ship_capacity_check(stg_ships: DataFrame, stg_ship_room_classes: DataFrame) -> DataFrame:
    """Rated capacity against cabin layout, with layout rows whose occupancy is off."""
    computed = F.col("room_count") * F.col("capacity_per_room")
    layout = stg_ship_room_classes.groupBy("ship_id").agg(
        F.count(F.lit(1)).alias("layout_rows"),
        F.sum("total_occupancy").alias("stated_berths"),
        F.sum(computed).alias("computed_berths"),
        F.count_if(F.col("total_occupancy").isNull()
                   | (F.col("total_occupancy") != computed)).alias("bad_layout_rows"))
    joined = stg_ships.select("ship_id", "max_passenger_capacity").join(layout, "ship_id", "left")
    return joined.select(
        "ship_id", "max_passenger_capacity",
        F.coalesce("layout_rows", F.lit(0)).cast("long").alias("layout_rows"),
        F.col("stated_berths").cast("long"), F.col("computed_berths").cast("long"),
        F.coalesce("bad_layout_rows", F.lit(0)).cast("long").alias("bad_layout_rows"))


def class_fares(fares: DataFrame, stg_room_class_masters: DataFrame) -> DataFrame:
    """Fare of each cabin class in the fare list or in the class master; NULL where the list lacks it."""
    listed = fares.select(trim_key("room_class_id").alias("room_class_id"), "fare", "is_unit_rate")
    known = stg_room_class_masters.select("room_class_id").distinct().withColumn("known", F.lit(True))
    return listed.join(known, "room_class_id", "full_outer").select(
        "room_class_id", "fare", "is_unit_rate", F.coalesce("known", F.lit(False)).alias("in_class_master"))


def fare_audit(stg_reservation_details: DataFrame, fares: DataFrame) -> DataFrame:
    """Charged fares against the list fare, per cabin class; ``fares`` has one row for each class."""
    t = stg_reservation_details.select("room_class_id", "applied_fare").join(
        fares.select("room_class_id", F.col("fare").alias("list_fare")), "room_class_id", "left")
    fare, lst = F.col("applied_fare"), F.col("list_fare")
    return t.groupBy("room_class_id").agg(
        F.first("list_fare", ignorenulls=True).alias("list_fare"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(fare.isNull()).alias("null_fares"),
        F.count_if(fare == lst).alias("at_list"),
        F.count_if(fare < lst).alias("below_list"),
        F.count_if(fare > lst).alias("above_list"),
        F.avg(fare).alias("avg_fare"),
    ).select("room_class_id", F.col("list_fare").cast("long"),
             *[F.col(c).cast("long").alias(c)
               for c in ("tickets", "null_fares", "at_list", "below_list", "above_list")],
             "avg_fare")
