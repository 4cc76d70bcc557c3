"""Fixed-width fields of an 80-column observation line.

Positions are 1-based and inclusive and count characters, not bytes. A slice
of a line that is too short is shorter or empty, never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBERED = "numbered"
UNNUMBERED = "unnumbered"
LAYOUTS = (NUMBERED, UNNUMBERED)

# Where the object's id sits in each layout: (first column, width).
ID_FIELDS = {NUMBERED: (1, 5), UNNUMBERED: (6, 7)}
# The observation date "YYYY MM DD.ddddd" sits in columns 16-31.
DATE_FIELD = (16, 16)
# Characters before the date field, for slicing its parts straight from a line.
DATE_OFFSET = DATE_FIELD[0] - 1
# Station code, columns 78-80; a line of fewer than 80 characters has none.
STATION_FIELD = (78, 3)
LINE_WIDTH = 80


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_field(value: Column | str = "value", layout: Column | str | None = None) -> Column:
    """The packed id of a line.

    ``layout`` is either one of ``"numbered"`` / ``"unnumbered"`` or a column
    holding those names, so one expression slices a union of both logs.
    """
    value = _col(value)
    if layout is None or (isinstance(layout, str) and layout in LAYOUTS):
        start, width = ID_FIELDS[layout or NUMBERED]
        return F.substring(value, start, width)
    layout_col = _col(layout)
    n_start, n_width = ID_FIELDS[NUMBERED]
    u_start, u_width = ID_FIELDS[UNNUMBERED]
    return F.when(layout_col == F.lit(NUMBERED), F.substring(value, n_start, n_width)).otherwise(
        F.substring(value, u_start, u_width)
    )


def date_field(value: Column | str = "value") -> Column:
    """The date text, columns 16-31."""
    start, width = DATE_FIELD
    return F.substring(_col(value), start, width)


def station_field(value: Column | str = "value") -> Column:
    """Station code, columns 78-80; null when the line is shorter than 80 characters."""
    value = _col(value)
    start, width = STATION_FIELD
    return F.when(F.length(value) >= LINE_WIDTH, F.substring(value, start, width))


def obs_type(value: Column | str = "value") -> Column:
    """Observation type, column 15, as written (a blank is a value)."""
    return F.substring(_col(value), 15, 1)


def discovery_mark(value: Column | str = "value") -> Column:
    """True when column 13 holds the observers' discovery asterisk."""
    return F.substring(_col(value), 13, 1) == F.lit("*")
