"""Each query against an independent DuckDB statement of what it returns.

The statements decode lines with DuckDB's own string, regex and date
functions, so they cannot share a decoding bug with the Spark expressions.
They run on the sf0.01 snapshot and on the odd copy (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from firstlight.plans import  catalog, decoding
from tests.conftest import duck_for
from tests.helpers import collect


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_catalog_preview_ranks_and_keys(spark, snapshot):
    import os

    from tests.conftest import data_dir

    folder = os.path.join(data_dir(), snapshot)
    got = [(r["rank"], r["id"]) for r in catalog.catalog_preview(spark, folder).orderBy("rank").collect()]
    expected = [(r[0], r[1]) for r in duck_for(folder).execute(catalog.CATALOG_PREVIEW_SQL).fetchall()]
    assert got == expected
