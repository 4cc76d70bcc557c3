"""Republished orbit records: parsing, merging and version history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstlight.functions.catalog import catalog_key
from firstlight.operators.sequence import with_neighbour
from firstlight.sources.catalog import CATALOG_COLUMNS, CATALOG_FIELDS, CATALOG_SCHEMA

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType([*CATALOG_SCHEMA.fields, T.StructField(_CORRUPT, T.StringType(), True)])
_STRING_FIELDS = [n for n, t in CATALOG_FIELDS if isinstance(t, T.StringType)]


@dataclass(frozen=True)
class ParsedFeed:
    """Feed rows split into accepted records and rejected rows."""

    accepted: DataFrame
    rejected: DataFrame


def _field_type(variant, name: str):
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def parse_feed(feed: DataFrame, text_col: str = "record") -> ParsedFeed:
    """Parse raw JSON orbit records with the catalog schema.

    A record is accepted when it is one JSON object whose catalog fields each
    hold null or a value of the field's type: strings for string fields,
    numbers for doubles (integers too), integers for ints, an array of
    strings for ``Other_desigs``. Unknown fields are ignored and absent ones
    are null.

    Values come from ``from_json`` with the explicit schema (exact number
    parsing, escapes resolved); its corrupt-record column flags records that
    do not parse or whose numbers do not fit. ``from_json`` would turn a
    number into text for a string field, so string fields are also checked
    against the JSON type the record actually holds. All checks of a record
    look at the same parsed values: a plain filter would be pushed below the
    projection and parse the text again for each of them.
    """
    text = F.col(text_col)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "false"}
    # A parser stops at the end of the first value; as an array, the text must hold that value alone.
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    record = F.struct(
        F.from_json(text, _PARSE_SCHEMA, options).alias("fields"),
        F.try_parse_json(text).alias("variant"),
        F.size(values).alias("values"),
    )

    def is_valid(r: Column) -> Column:
        ok = F.schema_of_variant(r["variant"]).startswith("OBJECT") & (r["values"] == 1)
        ok = ok & r["fields"].isNotNull() & r["fields"][_CORRUPT].isNull()
        for name in _STRING_FIELDS:
            ok = ok & F.coalesce(_field_type(r["variant"], name).isin("STRING", "VOID"), F.lit(True))
        desigs = _field_type(r["variant"], "Other_desigs").isin("ARRAY<STRING>", "ARRAY<VOID>", "VOID")
        return ok & F.coalesce(desigs, F.lit(True))

    valid = F.transform(F.filter(F.array(record), is_valid), lambda r: r["fields"])
    base = [c for c in feed.columns if c != text_col]
    accepted = feed.select(*base, F.explode(valid).alias("_fields")).select(*base, *(F.col(f"_fields.{c}").alias(c) for c in CATALOG_COLUMNS))
    rejected = feed.where(F.size(valid) == 0).select(*base, text_col)
    return ParsedFeed(accepted=accepted, rejected=rejected)


def latest_records(accepted: DataFrame, order=("published_at", "feed_file", "line_no")) -> DataFrame:
    """The last accepted record per non-null key, in publication order.

    ``max`` over a struct led by the ordering columns is a partial
    aggregate, so an object republished many times costs one row per task
    before the shuffle, unlike a window over the key.
    """
    keyed = accepted.withColumn("id", catalog_key()).where(F.col("id").isNotNull())
    packed = F.struct(*(F.col(c) for c in order), F.struct(*CATALOG_COLUMNS).alias("rec"))
    best = keyed.groupBy("id").agg(F.max(packed).alias("best"))
    return best.select(
        "id", *(F.col(f"best.{c}").alias(c) for c in order), *(F.col(f"best.rec.{c}").alias(c) for c in CATALOG_COLUMNS)
    )


def upsert_catalog(catalog: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge accepted feed records into a catalog; the latest record per key wins.

    ``catalog`` holds ``id, source, published_at`` and the catalog columns
    (see :func:`as_merged_catalog`). Rows whose key the feed never names,
    keyless rows included, stay as they are; every key in the feed ends with
    exactly one row. Applying the same feed again changes nothing.
    """
    latest = latest_records(accepted)
    replaced = catalog.join(latest.select("id"), on="id", how="left_anti")
    incoming = latest.select(
        "id", F.col("feed_file").alias("source"), "published_at", *CATALOG_COLUMNS
    )
    return replaced.unionByName(incoming)


def as_merged_catalog(catalog: DataFrame) -> DataFrame:
    """A plain catalog in merged form: ``id, source='catalog', published_at=null``, columns."""
    return catalog.select(
        catalog_key().alias("id"),
        F.lit("catalog").alias("source"),
        F.lit(None).cast("timestamp").alias("published_at"),
        *CATALOG_COLUMNS,
    )


VERSION_ORDER = ["published_at", "feed_file", "line_no"]


def orbit_versions(accepted: DataFrame) -> DataFrame:
    """One row per published version of each object's orbit, with its validity interval.

    Per key, in order of ``published_at, feed_file, line_no``, a record equal
    to the previous one in all catalog columns (nulls equal) is a repeat,
    not a version. ``valid_to`` is the next version's ``valid_from``.

    Previous and next records come from :func:`with_neighbour`, which
    range-partitions on the whole order, so an object republished very many
    times is spread over several tasks rather than held in one window.
    """
    keyed = accepted.withColumn("id", catalog_key()).where(F.col("id").isNotNull())
    keyed = keyed.withColumn("_record", F.struct(*CATALOG_COLUMNS))
    with_prev = with_neighbour(keyed, ["id"], VERSION_ORDER, ["_record"], "_before")
    changed = F.col("_before").isNull() | ~F.col("_record").eqNullSafe(F.col("_before._record"))
    versions = with_prev.where(changed).drop("_before")
    with_next = with_neighbour(versions, ["id"], VERSION_ORDER, ["published_at"], "_after", following=True)
    return with_next.select(
        "id",
        "feed_file",
        "line_no",
        F.col("published_at").alias("valid_from"),
        F.col("_after.published_at").alias("valid_to"),
        "a",
        "e",
        "i",
        "H",
        "Epoch",
    )


# Versions are looked up by id and period of this many days, so that a line meets few of them.
PERIOD_DAYS = 32


def with_current_orbit(lines: DataFrame, versions: DataFrame, columns: list[str]) -> DataFrame:
    """``lines`` with the ``columns`` of the orbit version that was current at ``received_at``.

    ``lines`` has ``id`` and ``received_at``; ``versions`` comes from
    :func:`orbit_versions`. Every line keeps its one row; the columns are null
    where no version was current. A version stands once in each period that it
    lasts, so this is an equi-join whose hot ids adaptive execution can split,
    and a line is compared with the versions of one period only.
    """

    def period(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / (PERIOD_DAYS * 86400))

    last = lines.agg(F.max("received_at").alias("t")).first()["t"]
    until = F.coalesce("valid_to", F.lit(last).cast("timestamp"))
    lasting = versions.where((F.col("valid_from") <= until) & F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True)))
    lasting = lasting.select(
        F.col("id").alias("_id"), "valid_to", *columns, F.explode(F.sequence(period(F.col("valid_from")), period(until))).alias("_period")
    )
    current = (
        (F.col("id") == F.col("_id"))
        & (period(F.col("received_at")) == F.col("_period"))
        & (F.col("valid_from") <= F.col("received_at"))
        & (F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to")))
    )
    return lines.join(lasting, current, "left").select(*lines.columns, *columns)
