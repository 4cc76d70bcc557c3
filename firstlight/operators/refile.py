"""Moving lines from an object's old designations to its current number or designation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.functions.catalog import NUMBER_PATTERN, catalog_key
from firstlight.functions.ids import decode_packed_id, is_numbered, pack_id
from firstlight.functions.lines import ID_FIELDS, NUMBERED, UNNUMBERED, id_field


@dataclass(frozen=True)
class Claims:
    """Which key claims a designation.

    ``single`` has ``designation, key`` where just one key does, ``disputed``
    has ``designation, keys`` (how many) and two of them otherwise.
    """

    single: DataFrame
    disputed: DataFrame


def designation_claims(catalog: DataFrame) -> Claims:
    """The designations that catalog records name, by their keys.

    Records whose number is malformed claim nothing, since their key isn't the
    object's number. Counting keys is a partial aggregate, so a designation
    named by very many records costs one row per task.
    """
    sound = catalog.where(F.col("Number").isNull() | F.col("Number").rlike(NUMBER_PATTERN))
    names = F.array_union(F.array("Principal_desig"), F.coalesce("Other_desigs", F.array().cast("array<string>")))
    named = sound.select(catalog_key().alias("key"), F.explode(names).alias("designation")).dropna().distinct()
    keys = named.groupBy("designation").agg(F.count(F.lit(1)).alias("keys"), F.min("key").alias("key"), F.max("key").alias("other_key"))
    return Claims(keys.where("keys = 1").select("designation", "key"), keys.where("keys > 1"))


def refile_lines(logs: DataFrame, claims: Claims) -> DataFrame:
    """``logs`` with each misfiled line under its object's key, and ``refiled_from``.

    An unnumbered line moves when exactly one key, and not the designation
    itself, claims its designation. A number goes to columns 1-5 and makes the
    line a numbered one; a designation goes to columns 6-12. Every other
    character stays, and so does every other line, also where the key has no
    packed form. There is one row out for each row in, and a second run changes
    nothing: a key that is a designation is claimed by itself.
    """
    moves = claims.single.where(F.col("designation") != F.col("key"))
    moves = moves.select("designation", pack_id("key").alias("packed")).where(F.col("packed").isNotNull())
    designation = F.when(F.col("layout") == UNNUMBERED, decode_packed_id(id_field("value", UNNUMBERED)))
    joined = logs.withColumn("designation", designation).join(moves, "designation", "left")

    value, packed = F.col("value"), F.col("packed")
    number_end = sum(ID_FIELDS[NUMBERED])
    first, width = ID_FIELDS[UNNUMBERED]
    rest = F.length(value)
    as_numbered = F.concat(packed, value.substr(F.lit(number_end), rest))
    as_unnumbered = F.concat(F.substring(value, 1, first - 1), packed, value.substr(F.lit(first + width), rest))
    to_numbered = packed.isNotNull() & is_numbered(packed)
    others = [c for c in logs.columns if c not in ("layout", "value")]
    return joined.select(
        F.when(to_numbered, F.lit(NUMBERED)).otherwise(F.col("layout")).alias("layout"),
        F.when(to_numbered, as_numbered).when(packed.isNotNull(), as_unnumbered).otherwise(value).alias("value"),
        *others,
        F.when(packed.isNotNull(), F.col("designation")).alias("refiled_from"),
    )
