"""Column expressions shared by every operator."""

from firstlight.functions.catalog import catalog_key
from firstlight.functions.ids import decode_packed_id, is_packed_id, pack_id, packed_kind
from firstlight.functions.lines import (
    date_field,
    discovery_mark,
    id_field,
    obs_type,
    station_field,
)
from firstlight.functions.positions import dec_degrees, ra_degrees, separation_arcsec
from firstlight.functions.times import (
    calendar_day,
    event_seconds,
    fraction_seconds,
    is_valid_date,
    iso_text,
    utc_date,
    utc_weekday,
    utc_year,
)

__all__ = [
    "calendar_day",
    "catalog_key",
    "date_field",
    "dec_degrees",
    "decode_packed_id",
    "discovery_mark",
    "event_seconds",
    "fraction_seconds",
    "id_field",
    "is_packed_id",
    "is_valid_date",
    "iso_text",
    "obs_type",
    "pack_id",
    "packed_kind",
    "ra_degrees",
    "separation_arcsec",
    "station_field",
    "utc_date",
    "utc_weekday",
    "utc_year",
]
