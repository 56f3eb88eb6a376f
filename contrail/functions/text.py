"""String helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (tabs, newlines, Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_to_null(c: Column) -> Column:
    """Trim white space of any kind from both ends; a blank result becomes null."""
    stripped = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.when(stripped == "", F.lit(None)).otherwise(stripped)


def empty_to_null(c: Column) -> Column:
    """Null for the empty string; every other value, white space included, is kept."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def callsign_prefix(callsign: Column) -> Column:
    """Upper-cased first three characters of a callsign, null when shorter or empty."""
    return F.when(F.length(callsign) >= 3, F.upper(F.substring(callsign, 1, 3)))
