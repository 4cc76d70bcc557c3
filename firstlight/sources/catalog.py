"""Orbit catalog readers.

The catalog is always read with an explicit schema: no inference pass over
the data, and a field that no record carries is simply null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I = T.StringType(), T.DoubleType(), T.IntegerType()

# Orbit record fields in catalog order, with their types.
CATALOG_FIELDS = [
    ("Number", _S),
    ("Name", _S),
    ("Principal_desig", _S),
    ("Other_desigs", T.ArrayType(_S, True)),
    ("Epoch", _D),
    ("M", _D),
    ("Peri", _D),
    ("Node", _D),
    ("i", _D),
    ("e", _D),
    ("n", _D),
    ("a", _D),
    ("H", _D),
    ("G", _D),
    ("Num_obs", _I),
    ("Num_opps", _I),
    ("Arc_years", _S),
    ("Arc_length", _I),
    ("rms", _D),
    ("U", _S),
    ("Last_obs", _S),
    ("Perihelion_dist", _D),
    ("Aphelion_dist", _D),
    ("Orbital_period", _D),
    ("Orbit_type", _S),
]
CATALOG_COLUMNS = [name for name, _ in CATALOG_FIELDS]
CATALOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CATALOG_FIELDS])


def read_catalog(
    spark: SparkSession, path: str, multi_line: bool = True, format: str | None = None
) -> DataFrame:
    """Read an orbit catalog with the catalog schema, as Parquet or JSON.

    ``format`` is ``"parquet"`` or ``"json"``; without it a path ending in
    ``.parquet`` is read as Parquet and anything else as JSON (see
    :func:`read_catalog_json` for ``multi_line``).
    """
    fmt = format or ("parquet" if path.rstrip("/").endswith(".parquet") else "json")
    if fmt == "parquet":
        return spark.read.schema(CATALOG_SCHEMA).parquet(path)
    if fmt == "json":
        return read_catalog_json(spark, path, multi_line=multi_line)
    raise ValueError(f"unknown catalog format {format!r}")


def read_catalog_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a JSON orbit catalog with the catalog schema.

    ``multi_line=True`` reads whole files holding one JSON array or object;
    each such file is parsed by one task, so large catalogs should be split
    into many files or stored as JSON Lines (``multi_line=False``), which
    Spark splits freely. ``FAILFAST`` makes a truncated or malformed file an
    error instead of a silent row of nulls.
    """
    return (
        spark.read.schema(CATALOG_SCHEMA)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .json(path)
    )
