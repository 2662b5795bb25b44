"""Reading and loading the raw layer.

Raw tables are read with their declared column types. A table is located
either by a path template (``{root}/{table}.parquet`` by default) or through
the catalog, in the raw namespace of an environment.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import literal_rows
from tidewater.schemas import FARE_TYPE_SCHEMA, MODEL_TABLES, RAW_SCHEMAS
from tidewater.sources.publish import publish_table

DEFAULT_TEMPLATE = "{root}/{table}.parquet"

# Raw namespace per environment; any other environment whose name starts with
# "dev" reads the development namespace.
RAW_NAMESPACES = {"prd": "ships_raw", "stg": "ships_raw_stg", "dev": "ships_raw_dev"}

# Domain of each published model, which names its output namespace.
MODEL_DOMAINS = {
    "fare_type": "seeds_master",
    "stg_ships": "stg_ship_management",
    "stg_room_class_masters": "stg_ship_management",
    "stg_ship_room_classes": "stg_ship_management",
    "stg_ports": "stg_route_operations",
    "stg_routes": "stg_route_operations",
    "stg_sections": "stg_route_operations",
    "stg_schedules": "stg_route_operations",
    "stg_reservations": "stg_sales",
    "stg_reservation_details": "stg_sales",
    "stg_inventories": "stg_sales",
    "int_vessel_schedules": "int_core",
    "int_reservation_combined": "int_sales",
    "int_daily_inventory_metrics": "int_inventory",
    "ticket_sailings": "int_core",
    "fct_ticket_sales": "marts",
    "fct_voyage_performance": "marts",
    "dim_passengers": "marts",
}
REPORTS_DOMAIN = "reports"

FARE_LIST = Path(__file__).resolve().parent.parent / "data" / "fare_type.csv"


class SchemaMismatch(ValueError):
    """A raw extract lacks a declared column or stores it with another type."""


def environment(env: str) -> str:
    """Canonical environment name: prd, stg or dev (any dev* name)."""
    if env in ("prd", "stg"):
        return env
    if env.startswith("dev"):
        return "dev"
    raise ValueError(f"unknown environment: {env!r}; expected prd, stg or dev*")


def raw_namespace(env: str) -> str:
    """Catalog database that holds the raw tables of an environment."""
    return RAW_NAMESPACES[environment(env)]


def output_namespace(base: str, domain: str | None, env: str) -> str:
    """Namespace of a published model: ``<base>_<domain>`` plus an environment suffix."""
    if domain is None:
        return base
    suffix = {"prd": "", "stg": "_stg", "dev": "_dev"}[environment(env)]
    return f"{base}_{domain.strip()}{suffix}"


@dataclass(frozen=True)
class Environment:
    """Where an environment keeps its raw tables and its models in the catalogue.

    ``base`` starts the names of all model schemas, so that separate warehouses can share
    an environment.
    """

    env: str
    base: str

    def raw(self, table: str) -> str:
        """Full name of a raw table."""
        return f"{raw_namespace(self.env)}.{table}"

    def model(self, name: str) -> str:
        """Full name of a model, in the schema of its domain; other names are reports."""
        return f"{output_namespace(self.base, MODEL_DOMAINS.get(name, REPORTS_DOMAIN), self.env)}.{name}"


def source_state(spark: SparkSession, root: str, tables=MODEL_TABLES, template: str = DEFAULT_TEMPLATE) -> str:
    """Identifies the files of the raw tables by name, size and time of change, without reading them."""
    paths = [template.format(root=root, table=t) for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count("path"), F.sum(digest)).first()
    return f"{n}:{total}"


def conform(df: DataFrame, table: str, strict: bool = False) -> DataFrame:
    """Select the declared columns of ``table`` in order, with declared types.

    A missing column raises. With ``strict``, a column stored with another
    type raises too instead of being cast.
    """
    schema = RAW_SCHEMAS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    if strict:
        wrong = [f"{f.name} ({stored[f.name].simpleString()} instead of "
                 f"{f.dataType.simpleString()})"
                 for f in schema.fields if stored[f.name] != f.dataType]
        if wrong:
            raise SchemaMismatch(f"{table}: mistyped column(s) {', '.join(wrong)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, root: str, table: str,
             template: str = DEFAULT_TEMPLATE, validate: bool = False) -> DataFrame:
    """Read one raw table stored as Parquet under ``root`` with its declared schema.

    The declared schema is handed to the reader, so no job runs to infer it.
    With ``validate`` the stored schema is checked first: a missing or
    mistyped column raises instead of reading as NULL.
    """
    path = template.format(root=root, table=table)
    if validate:
        conform(spark.read.parquet(path), table, strict=True)
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def read_raw_table(spark: SparkSession, env: str, table: str) -> DataFrame:
    """Read a raw table of an environment, as last loaded."""
    return conform(spark.table(f"{raw_namespace(env)}.{table}"), table)


class RawTables:
    """The raw extracts under one folder, read lazily with declared types."""

    def __init__(self, spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE):
        self.spark, self.root, self.template = spark, root, template
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.root, table, self.template)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in RAW_SCHEMAS:
            raise AttributeError(table)
        return self[table]


def fare_type(spark: SparkSession, path: str | Path = FARE_LIST) -> DataFrame:
    """The fare list: what each cabin class costs, for a whole room or for one person.

    The list comes with the library as a UTF-8 file with a header, which executors need not see.
    """
    with open(path, encoding="utf-8", newline="") as lines:
        rows = [tuple(None if r[f.name] == "" else r[f.name] for f in FARE_TYPE_SCHEMA) for r in csv.DictReader(lines)]
    return literal_rows(spark, rows, FARE_TYPE_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a UTF-8 CSV by the column names in its header; a missing column raises.

    Columns may stand in any order, and others are left out. A value that doesn't fit its
    declared type raises when it is read.
    """
    text = spark.read.csv(path, header=True, encoding="UTF-8", mode="FAILFAST")
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise SchemaMismatch(f"{path}: missing column(s) {', '.join(missing)}")
    declared = {f.name: f.dataType for f in schema.fields}
    stored = T.StructType([T.StructField(c, declared.get(c, T.StringType())) for c in text.columns])
    return spark.read.csv(path, schema=stored, header=True, encoding="UTF-8", mode="FAILFAST",
                          enforceSchema=False).select(*schema.fieldNames())


def ingest(df: DataFrame, env: str, table: str, strict: bool = True) -> DataFrame:
    """Load one extract into an environment's raw schema, replacing the previous load.

    A missing column raises before anything is written, and so does a mistyped one if
    ``strict``. Rows are kept as they are, repeats and padding included. Returns the raw table.
    """
    return publish_table(conform(df, table, strict), f"{raw_namespace(env)}.{table}")


def ingest_files(spark: SparkSession, env: str, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Load an extract from files: Parquet, CSV with a header, or another format that Spark reads."""
    source = read_csv(spark, path, RAW_SCHEMAS[table]) if fmt == "csv" else spark.read.format(fmt).load(path)
    return ingest(source, env, table)


def ingest_jdbc(spark: SparkSession, env: str, table: str, url: str, properties: dict | None = None,
                partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Load one table of an operational database.

    With a numeric ``partition_column`` and its bounds, Spark reads the table in
    ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if partition_column is not None:
        reader = reader.options(partitionColumn=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                                numPartitions=num_partitions)
    return ingest(reader.load(), env, table, strict=False)


def ingest_all(spark: SparkSession, env: str, root: str, tables=None, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Load every extract under ``root``; returns the number of rows of each raw table."""
    counts = [(t, ingest_files(spark, env, t, template.format(root=root, table=t)).count())
              for t in tables or RAW_SCHEMAS]
    return literal_rows(spark, counts, T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]))
