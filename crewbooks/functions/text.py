"""Text keys: full names, case folding and site keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(name: Column | str = "name", surname: Column | str = "surname") -> Column:
    """``name + ' ' + surname`` as stored; NULL if either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL: ``concat_ws`` skips it.
    """
    return F.concat(_c(name), F.lit(" "), _c(surname))


def fold(col: Column | str) -> Column:
    """Case-insensitive comparison key: Unicode lower case, nothing else."""
    return F.lower(_c(col))


def site_key(address: Column | str = "address") -> Column:
    """Site key of an address: trimmed, inner white space runs made one
    space, lower-cased. Variants of one site typed differently share it."""
    a = _c(address)
    trimmed = F.regexp_replace(a, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
