"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_present_date(*cols: str | Column) -> Column:
    """Each row's first non-NULL date column, as a date.

    This is ``coalesce``, not ``greatest``: a row (2024-01-10, 2024-03-01)
    gives 2024-01-10. Timestamps are cut to their day in the session zone.
    With no columns the result is a NULL date.
    """
    if not cols:
        return F.lit(None).cast("date")
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.to_date(F.coalesce(*parts)) if len(parts) > 1 else F.to_date(parts[0])
