"""The warehouse's model graph.

``FerryWarehouse`` wires raw tables to staging models, the three joined tables and the
marts. Given an environment, it publishes the joined tables and marts there the first time
they are asked for, and everything that reads them afterwards, in any session, gets the
published rows. They are built anew once the raw files have changed. Without an
environment, all models are lazy DataFrames over the raw tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.columns import month_start
from tidewater.operators import intermediate, staging
from tidewater.plans import marts
from tidewater.plans.marts import MONTH
from tidewater.sources.publish import publish_table, published_build
from tidewater.sources.raw import Environment, RawTables, source_state

# Build time stamped on every row of the joined tables when none is given.
DEFAULT_BUILD_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)

STAGING_MODELS = (
    "stg_ships", "stg_room_class_masters", "stg_ship_room_classes", "stg_ports",
    "stg_routes", "stg_sections", "stg_schedules", "stg_reservations",
    "stg_reservation_details", "stg_inventories",
)
JOINED_MODELS = ("int_vessel_schedules", "int_reservation_combined",
                 "int_daily_inventory_metrics")

# Raw table behind each staging model.
STAGING_SOURCE = {m: m[len("stg_"):] for m in STAGING_MODELS}

# Models each joined table reads.
JOINED_INPUTS = {
    "int_vessel_schedules": ("stg_schedules", "stg_sections", "stg_ports", "stg_ships"),
    "int_reservation_combined": ("stg_reservations", "stg_reservation_details", "stg_schedules",
                                 "stg_room_class_masters", "int_vessel_schedules"),
    "int_daily_inventory_metrics": ("stg_inventories",),
}


# Facts are stored in folders by departure month, sorted by sailing.
FACTS = ("fct_ticket_sales", "fct_voyage_performance")


class FerryWarehouse:
    """All models over one set of raw tables and one build time."""

    def __init__(self, spark: SparkSession, raw: RawTables | str,
                 as_of: dt.datetime = DEFAULT_BUILD_TIME,
                 overrides: dict[str, DataFrame] | None = None, environment: Environment | None = None,
                 variant: str = ""):
        self.spark = spark
        self.raw = raw if isinstance(raw, RawTables) else RawTables(spark, raw)
        self.as_of = as_of
        self.overrides = dict(overrides or {})
        self.environment = environment
        self.variant = variant

    @cached_property
    def build(self) -> str:
        """What published tables are made from: the build time and the raw files as they are now.

        A build that doesn't use the raw rows as they are names its ``variant`` too.
        """
        return f"{self.variant}{self.as_of.isoformat()} {source_state(self.spark, self.raw.root, template=self.raw.template)}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a published model."""
        relation = self.environment.model(name)
        if name not in FACTS:
            return publish_table(df, relation, self.build)
        gathered = MONTH in df.columns
        return publish_table(df if gathered else df.withColumn(MONTH, month_start("departure_date")), relation, self.build,
                             MONTH, "schedule_id", gather=not gathered)

    def _stored(self, name: str) -> DataFrame:
        """A model as published from the present raw files, which it is now if it wasn't yet."""
        if name in self.overrides:
            return self.overrides[name]
        if self.environment is None:
            return self.derive(name)
        relation = self.environment.model(name)
        if published_build(self.spark, relation) == self.build:
            return self.spark.table(relation)
        return self.publish(name, self.derive(name))

    def current(self, name: str) -> DataFrame:
        """A model as published if that is up to date; otherwise derived, without storing it.

        For a reader of a few columns: Spark then carries only those through the joins.
        """
        if name not in self.overrides and self.environment is not None and published_build(
                self.spark, self.environment.model(name)) != self.build:
            return self.derive(name)
        return self._stored(name)

    def model(self, name: str) -> DataFrame:
        """A model by name."""
        return getattr(self, name)

    def _or(self, name: str, build) -> DataFrame:
        return self.overrides[name] if name in self.overrides else build()

    # Staging layer.
    @cached_property
    def stg_ships(self) -> DataFrame:
        return self._or("stg_ships", lambda: staging.stg_ships(self.raw["ships"]))

    @cached_property
    def stg_room_class_masters(self) -> DataFrame:
        return self._or("stg_room_class_masters",
                        lambda: staging.stg_room_class_masters(self.raw["room_class_masters"]))

    @cached_property
    def stg_ship_room_classes(self) -> DataFrame:
        return self._or("stg_ship_room_classes",
                        lambda: staging.stg_ship_room_classes(self.raw["ship_room_classes"]))

    @cached_property
    def stg_ports(self) -> DataFrame:
        return self._or("stg_ports", lambda: staging.stg_ports(self.raw["ports"]))

    @cached_property
    def stg_routes(self) -> DataFrame:
        return self._or("stg_routes", lambda: staging.stg_routes(self.raw["routes"]))

    @cached_property
    def stg_sections(self) -> DataFrame:
        return self._or("stg_sections", lambda: staging.stg_sections(self.raw["sections"]))

    @cached_property
    def stg_schedules(self) -> DataFrame:
        return self._or("stg_schedules", lambda: staging.stg_schedules(self.raw["schedules"]))

    @cached_property
    def stg_reservations(self) -> DataFrame:
        return self._or("stg_reservations",
                        lambda: staging.stg_reservations(self.raw["reservations"]))

    @cached_property
    def stg_reservation_details(self) -> DataFrame:
        return self._or("stg_reservation_details",
                        lambda: staging.stg_reservation_details(self.raw["reservation_details"]))

    @cached_property
    def stg_inventories(self) -> DataFrame:
        return self._or("stg_inventories", lambda: staging.stg_inventories(self.raw["inventories"]))

    # Joined tables.
    @cached_property
    def vessel_schedules_with_keys(self) -> DataFrame:
        """The per-sailing table plus the sailing's route and port IDs."""
        return intermediate.int_vessel_schedules(
            self.stg_schedules, self.stg_sections, self.stg_ports, self.stg_ships,
            as_of=self.as_of, keep_keys=True)

    @cached_property
    def reservation_combined_with_route(self) -> DataFrame:
        """The per-ticket table plus the sailing's route ID."""
        return intermediate.int_reservation_combined(
            self.stg_reservations, self.stg_reservation_details, self.ticket_sailings,
            self.stg_room_class_masters, as_of=self.as_of, keep_route=True)

    def derive(self, name: str) -> DataFrame:
        """A joined table or mart made from the models it reads, whatever is published of itself."""
        match name:
            case "int_vessel_schedules":
                return self.vessel_schedules_with_keys.select(*intermediate.VESSEL_SCHEDULE_COLUMNS)
            case "ticket_sailings":
                return intermediate.ticket_sailings(self.stg_schedules, self.int_vessel_schedules)
            case "int_reservation_combined":
                return self.reservation_combined_with_route.select(*intermediate.RESERVATION_COMBINED_COLUMNS)
            case "int_daily_inventory_metrics":
                return intermediate.int_daily_inventory_metrics(self.stg_inventories, as_of=self.as_of)
            case "fct_ticket_sales":
                return marts.fct_ticket_sales(self.reservation_combined_with_route, self.stg_routes,
                                              by_month=self.environment is not None)
            case "fct_voyage_performance":
                return marts.fct_voyage_performance(
                    self.vessel_schedules_with_keys, self.fct_ticket_sales, self.stg_ships, self.stg_routes,
                    self.raw["holidays"])
            case "dim_passengers":
                return marts.dim_passengers(self.fct_ticket_sales, self.raw["passengers"])
        raise KeyError(name)

    @cached_property
    def int_vessel_schedules(self) -> DataFrame:
        return self._stored("int_vessel_schedules")

    @cached_property
    def ticket_sailings(self) -> DataFrame:
        """What the ticket tables take from each sailing."""
        return self._stored("ticket_sailings")

    @cached_property
    def int_reservation_combined(self) -> DataFrame:
        return self._stored("int_reservation_combined")

    @cached_property
    def int_daily_inventory_metrics(self) -> DataFrame:
        return self._stored("int_daily_inventory_metrics")

    # Marts.
    @cached_property
    def fct_ticket_sales(self) -> DataFrame:
        return self._stored("fct_ticket_sales")

    @cached_property
    def fct_voyage_performance(self) -> DataFrame:
        return self._stored("fct_voyage_performance")

    @cached_property
    def dim_passengers(self) -> DataFrame:
        return self._stored("dim_passengers")

    @cached_property
    def passenger_master_clean(self) -> DataFrame:
        return marts.passenger_master_clean(self.raw["passengers"])
