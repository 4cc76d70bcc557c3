"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math


def _norm(x):
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 9)
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, (list, tuple)):
        return tuple(_norm(y) for y in x)
    return x


def multiset(rows) -> list:
    """Rows as a sorted list of normalized tuples (order-free comparison)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def collect(df) -> list:
    """Collect a Spark DataFrame as Python rows with timestamps in UTC.

    Spark converts TIMESTAMP values to local datetimes on collect; reading
    them as epoch microseconds avoids any dependence on the session zone.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    epoch = datetime.datetime(1970, 1, 1)
    ts_idx = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.TimestampType)}
    for r in df.select(*cols).collect():
        vals = list(r)
        for i in ts_idx:
            if vals[i] is not None:
                vals[i] = epoch + datetime.timedelta(microseconds=vals[i])
        out.append(tuple(vals))
    return out
