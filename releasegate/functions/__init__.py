"""Column expressions shared by the operators; all are built-in Spark functions."""

from releasegate.functions.dates import first_present_date
from releasegate.functions.manifest import (
    manifest_suffix,
    manifest_table_list,
    table_suffix,
    with_manifest_names,
)
from releasegate.functions.numbers import format_threshold, pct
from releasegate.functions.text import strip_ws

__all__ = [
    "first_present_date",
    "format_threshold",
    "manifest_suffix",
    "manifest_table_list",
    "pct",
    "strip_ws",
    "table_suffix",
    "with_manifest_names",
]
