"""Names carried by a landed file's path: ``<area>/<player folder>/<file>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text removed from a file name, in this order, to get the match id.
MATCH_ID_NOISE = ("match_", "_timeline", ".json")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def match_id_from_path(path: Column | str) -> Column:
    """The file name with every 'match_', '_timeline' and '.json' removed."""
    out = file_name(path)
    for noise in MATCH_ID_NOISE:
        out = F.replace(out, F.lit(noise), F.lit(""))
    return out


def folder_from_path(path: Column | str) -> Column:
    """Path text between the first and the last '/': the player folder."""
    p = _col(path)
    first = F.instr(p, "/")
    last = F.length(p) - F.length(file_name(p))
    return F.when(last > first, F.substring(p, first + 1, last - first - 1)).otherwise(F.lit(""))


def is_valid_document() -> Column:
    """A landed file could be parsed when both document parts are present."""
    return F.col("metadata").isNotNull() & F.col("info").isNotNull()
