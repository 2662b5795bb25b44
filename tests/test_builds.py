"""Builds: tests gate models, tables are replaced as a whole, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tidewater.plans import refresh
from tidewater.plans.warehouse import FerryWarehouse
from tidewater.sources.raw import Environment, SchemaMismatch, ingest_files


@pytest.fixture()
def place():
    """Schemas that no other test uses."""
    return Environment("prd", f"test_{uuid.uuid4().hex[:10]}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _clean_copy(src: str, dst: str) -> str:
    """A copy of the raw tables with the rows that fail the declared tests removed."""
    import duckdb
    os.makedirs(dst, exist_ok=True)
    con = duckdb.connect()
    keys = {"ports": "port_id", "routes": "route_id", "ships": "ship_id",
            "room_class_masters": "room_class_id", "schedules": "schedule_id",
            "reservations": "reservation_id"}
    from tidewater.operators.quality import NOT_NULL_COLUMNS
    for f in os.listdir(src):
        t = f[:-len(".parquet")]
        where = " AND ".join(f"{c} IS NOT NULL" for c in NOT_NULL_COLUMNS.get(t, [])) or "TRUE"
        sql = f"SELECT * FROM read_parquet('{src}/{f}') WHERE {where}"
        if t in keys:
            k = keys[t]
            sql = f"SELECT * FROM ({sql}) QUALIFY row_number() OVER (PARTITION BY {k}) = 1"
        con.sql(sql).write_parquet(f"{dst}/{f}")
    return dst


def test_restarts_equal_uninterrupted_builds(spark, scratch, place):
    raw = _clean_copy(data_dir("sf0.001"), os.path.join(scratch, "raw"))
    table = place.model("int_reservation_combined")
    first = _rows(refresh.warehouse_refresh(spark, raw, place))
    assert all(status == "success" for _, status, _ in first)
    contents = _rows(spark.table(table))
    assert _rows(refresh.warehouse_refresh(spark, raw, place)) == first and _rows(spark.table(table)) == contents

    # An interrupted build published only the per-sailing table; the restart completes it.
    other = Environment("prd", place.base + "_b")
    refresh.run_build(spark, raw, other, ["stg_schedules", "stg_sections", "stg_ports", "stg_ships", "int_vessel_schedules"])
    plan = lambda: spark.table(other.model("int_vessel_schedules")).inputFiles()
    kept = plan()
    assert _rows(refresh.warehouse_refresh(spark, raw, other, resume=True)) == first
    assert _rows(spark.table(other.model("int_reservation_combined"))) == contents and plan() == kept

    # Then the tickets change, and a restart must not keep what was made from the old ones.
    path = os.path.join(raw, "reservation_details.parquet")
    fewer = pq.read_table(path).slice(0, 1000)
    os.remove(path)
    pq.write_table(fewer, path)
    restarted = _rows(refresh.warehouse_refresh(spark, raw, other, resume=True))
    assert restarted == _rows(refresh.warehouse_refresh(spark, raw, Environment("prd", place.base + "_c")))
    assert dict((m, n) for m, _, n in restarted)["int_reservation_combined"] <= 1000


def test_rows_that_fail_their_tests_are_set_aside(spark, place):
    raw = data_dir("odd")
    got = {r.model: r for r in refresh.quarantined_refresh(spark, raw, place).collect()}
    assert len(got) == 13
    clean = FerryWarehouse(spark, raw)
    for model, r in got.items():
        if model.startswith("stg_"):
            assert r.row_count + r.set_aside_rows == clean.model(model).count()
    ids = spark.table(place.model("stg_reservations")).select("reservation_id")
    assert ids.count() == ids.distinct().count() == got["stg_reservations"].row_count
    reasons = spark.table(place.model("set_aside_rows")).groupBy("reason").sum("copies").collect()
    assert {r[0] for r in reasons} == {"missing_value", "repeated_row", "repeated_id"}


def test_ingest_rejects_missing_column(spark, scratch):
    broken = os.path.join(scratch, "ports.parquet")
    pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), "ports.parquet")).drop(["port_name"]), broken)
    with pytest.raises(SchemaMismatch, match="port_name"):
        ingest_files(spark, "prd", "ports", broken)
    assert not spark.catalog.tableExists("ships_raw.ports")


def test_environments_stay_apart(spark, place):
    as_of = dt.datetime(2026, 1, 15, 18, tzinfo=dt.timezone.utc)
    got = refresh.environment_publish(spark, data_dir("odd"), Environment("stg", place.base), as_of).collect()
    assert len(got) == 24 and {r.schema_name for r in got} == {"ships_raw_stg"} | {
        f"{place.base}_{d}_stg" for d in ("seeds_master", "stg_ship_management", "stg_route_operations", "stg_sales",
                                          "int_core", "int_sales", "int_inventory")}
    wh = FerryWarehouse(spark, data_dir("odd"))
    for r in got:
        assert r.relation_type == ("view" if r.relation_name.startswith("stg_") else "table")
        assert (r.updated_at is not None) == r.relation_name.startswith("int_")
        published = spark.table(f"{r.schema_name}.{r.relation_name}")
        own = (wh.model(r.relation_name) if "_" in r.relation_name and hasattr(FerryWarehouse, r.relation_name)
               else None if r.relation_name == "fare_type" else wh.raw[r.relation_name])
        assert published.count() == r.row_count == (8 if own is None else own.count()), r
    stamps = spark.table(f"{place.base}_int_core_stg.int_vessel_schedules").selectExpr("unix_seconds(updated_at)")
    assert {r[0] for r in stamps.distinct().collect()} == {int(as_of.timestamp())}
    before = _rows(spark.table("ships_raw_stg.ports"))
    # Loading development data leaves the staging environment as it is.
    refresh.environment_publish(spark, data_dir("sf0.001"), Environment("dev_anna", place.base), as_of)
    assert _rows(spark.table("ships_raw_stg.ports")) == before != _rows(spark.table("ships_raw_dev.ports"))
    with pytest.raises(ValueError):
        Environment("test", place.base).model("stg_ports")
