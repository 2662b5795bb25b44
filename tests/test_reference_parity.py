"""Every job with a reference statement returns the same rows as DuckDB does.

Run over the small table set with NULLs, repeated rows and repeated keys, and
over the regular sf0.001 tables.
"""

from __future__ import annotations

import pytest

from conftest import data_dir
from parity import compare, duckdb_over
from tidewater.plans import jobs, reference_sql

NAMES = reference_sql.available()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, folder, name, scratch):
    if folder == "odd" and name.startswith("stream_"):
        # Repeated ticket rows that differ count under the first copy to arrive,
        # which a statement over a view cannot tell; the stream tests cover these.
        pytest.skip("arrival order decides between differing copies")
    raw = data_dir(folder)
    fn = getattr(jobs, name)
    kwargs = {"output_dir": scratch} if name.startswith("stream_") else {}
    ok, msg = compare(fn(spark, raw, **kwargs), duckdb_over(raw), reference_sql.statement(name))
    assert ok, msg
