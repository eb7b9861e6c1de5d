"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around registry and status text: the ASCII controls
# that count as space, plus the Unicode space separators, so that tabs, line
# breaks and non-breaking spaces never decide a status or a profile.
_WS = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_STRIP = rf"\A{_WS}+|{_WS}+\z"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included.

    Spark's ``trim`` only removes the space character, so this uses a regex.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP, "")


# Characters that ``partitionBy`` writes as % and two hex digits.
ESCAPED = "%\"#'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32)))


def folder_name(value: str) -> str:
    """The name that ``partitionBy`` gives a value's folder."""
    return "".join(f"%{ord(c):02X}" if c in ESCAPED else c for c in value) or "__HIVE_DEFAULT_PARTITION__"
