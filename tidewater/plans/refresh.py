"""Builds: test the raw tables, then publish views, tables, marts and reports by name.

A build runs the declared not-null and uniqueness tests first, in one pass
per raw table (the same pass counts its rows). A model is skipped when a
test on its source fails, and a joined table when any model it reads was
skipped; skipped tables keep their previous contents.

Staging models are published as views, the others as tables, each replaced as a whole (see
:mod:`tidewater.sources.publish`). Every table records its build time and the raw files it was
made from. A restarted build keeps what matches both and writes the rest, so it ends with
the same contents as an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import literal_rows, trim_key
from tidewater.operators import quality
from tidewater.operators.staging import select_list
from tidewater.plans import kpis
from tidewater.plans.marts import MONTH
from tidewater.plans.warehouse import (
    DEFAULT_BUILD_TIME,
    FACTS,
    JOINED_INPUTS,
    JOINED_MODELS,
    STAGING_MODELS,
    STAGING_SOURCE,
    FerryWarehouse,
)
from tidewater.schemas import SOURCE_TABLES
from tidewater.session import saved
from tidewater.sources.publish import publish_table, publish_view, published_build
from tidewater.sources.raw import Environment, RawTables, fare_type, ingest_all

STATUS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

SALES_STAGING = ("stg_reservations", "stg_reservation_details", "stg_inventories")

# The KPI reports and the mart that each is computed from.
REPORTS = {
    "kpi_load_factor": "fct_voyage_performance",
    "kpi_lead_time": "fct_ticket_sales",
    "kpi_arpu": "fct_ticket_sales",
    "kpi_repeat_rate": "dim_passengers",
    "kpi_demographic_share": "dim_passengers",
    "kpi_member_ratio": "fct_ticket_sales",
    "kpi_load_by_slot": "fct_voyage_performance",
}


def test_sources(raw: RawTables | dict[str, DataFrame], tables) -> tuple[set[str], dict[str, int]]:
    """Run the declared tests on ``tables``; return the failing tables and row counts.

    Each table is scanned once for its not-null counts and its row count;
    each unique key costs one aggregation. Only the small reports reach the
    driver.
    """
    tables = list(tables)
    parts = []
    for t in tables:
        cols = quality.NOT_NULL_COLUMNS.get(t, [])
        counts = raw[t].agg(F.count(F.lit(1)).alias("__rows"),
                            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.unpivot([], ["__rows", *cols], "column_name", "failures")
        parts.append(stacked.select(F.lit(t).alias("table_name"), "column_name",
                                    F.col("failures").cast("long").alias("failures")))
    for t in tables:
        for c in quality.UNIQUE_COLUMNS.get(t, []):
            parts.append(quality.check_unique(raw[t], t, c)
                         .withColumn("column_name", F.concat(F.lit("unique:"), "column_name")))
    report = reduce(DataFrame.unionByName, parts).collect()
    rows = {r["table_name"]: int(r["failures"]) for r in report if r["column_name"] == "__rows"}
    failed = {r["table_name"] for r in report if r["column_name"] != "__rows" and r["failures"] > 0}
    return failed, rows


def run_build(spark: SparkSession, raw_dir: str, environment: Environment, models: list[str],
              as_of: dt.datetime = DEFAULT_BUILD_TIME, resume: bool = False,
              overrides: dict[str, DataFrame] | None = None) -> DataFrame:
    """Test sources, then publish ``models`` in dependency order; one status row each.

    With ``resume``, tables that were published from the same raw files and build time stay.
    """
    raw = RawTables(spark, raw_dir)
    wh = FerryWarehouse(spark, raw, as_of=as_of, overrides=overrides, environment=environment)
    failed, rows = test_sources(raw, sorted({STAGING_SOURCE[m] for m in models if m in STAGING_SOURCE}))
    skipped: set[str] = set()
    statuses = []
    for m in models:
        source = STAGING_SOURCE.get(m)
        if source in failed or any(dep in skipped for dep in JOINED_INPUTS.get(m, ())):
            skipped.add(m)
            statuses.append((m, "skipped", None))
        elif source:
            path = raw.template.format(root=raw.root, table=source)
            publish_view(spark, environment.model(m), f"SELECT {', '.join(select_list(m))} FROM parquet.`{path}`")
            statuses.append((m, "success", rows[source]))
        else:
            if m == "int_reservation_combined":
                wh.overrides["ticket_sailings"] = wh.publish("ticket_sailings", wh.derive("ticket_sailings"))
            if not (resume and published_build(spark, environment.model(m)) == wh.build):
                wh.overrides[m] = wh.publish(m, wh.derive(m))
            statuses.append((m, "success", spark.table(environment.model(m)).count()))
    return literal_rows(spark, statuses, STATUS_SCHEMA)


def warehouse_refresh(spark: SparkSession, raw_dir: str, environment: Environment,
                      as_of: dt.datetime = DEFAULT_BUILD_TIME, resume: bool = False) -> DataFrame:
    """Full build: ten staging views and the three joined tables."""
    return run_build(spark, raw_dir, environment, [*STAGING_MODELS, *JOINED_MODELS], as_of, resume)


def staging_refresh(spark: SparkSession, raw_dir: str, environment: Environment,
                    as_of: dt.datetime = DEFAULT_BUILD_TIME) -> DataFrame:
    """Staging layer only: the ten views, after testing their sources."""
    return run_build(spark, raw_dir, environment, list(STAGING_MODELS), as_of)


def sales_domain_refresh(spark: SparkSession, raw_dir: str, environment: Environment,
                         as_of: dt.datetime = DEFAULT_BUILD_TIME) -> DataFrame:
    """Sales domain: three staging views and the per-ticket table.

    The per-sailing table is read as last published; if it never was, it is published first.
    """
    name = "int_vessel_schedules"
    published = published_build(spark, environment.model(name)) is not None
    return run_build(spark, raw_dir, environment, [*SALES_STAGING, "int_reservation_combined"], as_of,
                     overrides={name: spark.table(environment.model(name))} if published else None)


def set_apart(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a raw table into rows that pass its declared tests, and the others with their reason.

    Set aside are rows that lack a mandatory value, all but one of equal rows, and all but the
    smallest of the rows that share a unique ID after trimming. Equal rows are counted before
    anything else, and ``copies`` says how many of them a reason covers. The verdicts are stored,
    so that both parts come from one comparison of the rows.
    """
    columns = df.columns
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    incomplete = reduce(Column.__or__, [F.col(c).isNull() for c in quality.NOT_NULL_COLUMNS[table]])
    place = F.lit(1)
    for key in quality.UNIQUE_COLUMNS.get(table, []):
        place = F.row_number().over(Window.partitionBy(incomplete, trim_key(key)).orderBy(*columns))
    rows = saved(rows.withColumns({"incomplete": incomplete, "place": place}))
    reasons = F.when(F.col("incomplete"), F.array(F.struct(F.lit("missing_value").alias("reason"), "copies"))).otherwise(
        F.array(F.struct(F.lit("repeated_row").alias("reason"), (F.col("copies") - 1).alias("copies")),
                F.struct(F.lit("repeated_id").alias("reason"), F.when(F.col("place") > 1, 1).otherwise(0).cast("long").alias("copies"))))
    aside = rows.select(F.lit(table).alias("table_name"), F.to_json(F.struct(*columns)).alias("row"),
                        F.inline(reasons)).where("copies > 0")
    return rows.where("NOT incomplete AND place = 1").select(*columns), aside


ASIDE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("set_aside_rows", T.LongType()),
])


def quarantined_refresh(spark: SparkSession, raw_dir: str, environment: Environment,
                        as_of: dt.datetime = DEFAULT_BUILD_TIME) -> DataFrame:
    """Full build from the raw rows that pass the source tests; one row per model.

    The other rows are published as ``set_aside_rows``, each with its table and reason, and the
    raw tables stay as they are. Staging views read the rows that passed, and no model is skipped.
    """
    raw = RawTables(spark, raw_dir)
    parts = {t: set_apart(raw[t], t) for t in SOURCE_TABLES}
    aside = publish_table(reduce(DataFrame.unionByName, [rows for _, rows in parts.values()]),
                          environment.model("set_aside_rows"))
    passed = {t: publish_table(rows, environment.model(f"passed_{t}")) for t, (rows, _) in parts.items()}
    failed, _ = test_sources(passed, SOURCE_TABLES)
    if failed:
        raise ValueError(f"rows that fail their tests are left in {', '.join(sorted(failed))}")
    removed = {r[0]: r[1] for r in aside.groupBy("table_name").agg(F.sum("copies")).collect()}
    overrides = {m: publish_view(spark, environment.model(m), f"SELECT {', '.join(select_list(m))} "
                                 f"FROM {environment.model(f'passed_{STAGING_SOURCE[m]}')}") for m in STAGING_MODELS}
    statuses = [(m, df.count(), removed.get(STAGING_SOURCE[m], 0)) for m, df in overrides.items()]
    wh = FerryWarehouse(spark, raw, as_of=as_of, overrides=overrides, environment=environment, variant="quarantined")
    for m in JOINED_INPUTS:
        if m == "int_reservation_combined":
            wh.overrides["ticket_sailings"] = wh.publish("ticket_sailings", wh.derive("ticket_sailings"))
        wh.overrides[m] = wh.publish(m, wh.derive(m))
        statuses.append((m, wh.overrides[m].count(), None))
    return literal_rows(spark, statuses, ASIDE_SCHEMA)


RELATION_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("relation_name", T.StringType()),
    T.StructField("relation_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])


def environment_publish(spark: SparkSession, raw_dir: str, environment: Environment, as_of: dt.datetime) -> DataFrame:
    """Load the extracts into an environment, and publish all models from there.

    Raw tables hold the extracts unchanged. Staging models become views over them, so they
    follow the next load too; the joined tables and the fare list become tables. Nothing is
    skipped, whatever the tests say. Returns one row for each relation.
    """
    ingest_all(spark, environment.env, raw_dir, SOURCE_TABLES)
    relations = [(environment.raw(t), "table", None) for t in SOURCE_TABLES]
    publish_table(fare_type(spark), environment.model("fare_type"))
    relations.append((environment.model("fare_type"), "table", None))
    overrides = {}
    for m in STAGING_MODELS:
        overrides[m] = publish_view(spark, environment.model(m), f"SELECT {', '.join(select_list(m))} "
                                    f"FROM {environment.raw(STAGING_SOURCE[m])}")
        relations.append((environment.model(m), "view", None))
    wh = FerryWarehouse(spark, raw_dir, as_of=as_of, overrides=overrides, environment=environment)
    for m in JOINED_MODELS:
        wh.overrides[m] = wh.publish(m, wh.derive(m))
        relations.append((environment.model(m), "table", as_of))
    return literal_rows(spark, [(*name.split("."), kind, spark.table(name).count(), stamp)
                                for name, kind, stamp in relations], RELATION_SCHEMA)


MART_SCHEMA = T.StructType([
    T.StructField("relation_name", T.StringType()),
    T.StructField("relation_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("departure_months", T.LongType()),
])


def reporting_refresh(spark: SparkSession, raw_dir: str, environment: Environment,
                      as_of: dt.datetime = DEFAULT_BUILD_TIME) -> DataFrame:
    """Publish the three marts, then write all KPI reports from them; one row for each relation.

    Each mart is derived once, and no report reads a raw table, so marts and reports agree.
    ``departure_months`` counts the months that a fact has folders for.
    """
    wh = FerryWarehouse(spark, raw_dir, as_of=as_of, environment=environment)
    relations = []
    for m in (*FACTS, "dim_passengers"):
        mart = wh.overrides[m] = wh.publish(m, wh.derive(m))
        months = mart.agg(F.count_distinct(MONTH)).first()[0] if m in FACTS else None
        relations.append((m, "mart", mart.count(), months))
    for report, mart in REPORTS.items():
        table = publish_table(getattr(kpis, report)(wh.model(mart)), environment.model(report), wh.build)
        relations.append((report, "report", table.count(), None))
    return literal_rows(spark, relations, MART_SCHEMA)
