"""Helpers that compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("ships", "room_class_masters", "ship_room_classes", "ports", "routes", "sections",
              "schedules", "reservations", "reservation_details", "inventories", "passengers",
              "holidays", "campaigns", "coupon_uses", "ticket_statuses", "inventory_snapshots")


def duckdb_over(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per raw table of ``raw_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return (3, float(v))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, dt.datetime(v.year, v.month, v.day).isoformat())
    return (5, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str, columns: list[str] | None = None) -> tuple[bool, str]:
    """True when both engines return the same multiset of rows."""
    columns = columns or spark_df.columns
    rel = con.sql(sql)
    got_cols = rel.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in columns]:
        return False, f"columns differ: spark {columns} duckdb {got_cols}"
    left = normalise(spark_df.select(*columns).collect())
    right = normalise(rel.fetchall())
    if left == right:
        return True, f"{len(left)} rows equal"
    from collections import Counter
    cl, cr = Counter(left), Counter(right)
    only_l = list((cl - cr).elements())[:3]
    only_r = list((cr - cl).elements())[:3]
    return False, (f"spark {len(left)} rows, duckdb {len(right)} rows; "
                   f"only in spark {only_l}; only in duckdb {only_r}")
