"""Keys of orbit catalog records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed permanent number: digits without a leading zero, in parentheses.
NUMBER_PATTERN = r"^\([1-9][0-9]*\)\z"


def catalog_key(number: Column | str = "Number", principal: Column | str = "Principal_desig") -> Column:
    """The key the discovery join matches on.

    ``Number`` without its first and last characters, whatever they are
    (``(433)`` gives ``433``, a bare ``433`` gives ``3``, two characters or
    fewer give ``''``), else ``Principal_desig``. An empty ``Number`` gives
    ``''`` and never falls back.
    """
    n = F.col(number) if isinstance(number, str) else number
    p = F.col(principal) if isinstance(principal, str) else principal
    trimmed = n.substr(F.lit(2), F.greatest(F.length(n) - 2, F.lit(0)))
    return F.when(n.isNotNull(), trimmed).otherwise(p)
