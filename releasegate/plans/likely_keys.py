"""Column sets that tell the rows of a table apart, for tables whose key nobody declared."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.functions.numbers import pct
from releasegate.plans.compare import both_sides, compared_tables
from releasegate.plans.profiles import VOLUME
from releasegate.plans.run import ReleaseQa
from releasegate.plans.snapshots import wanted_rows
from releasegate.session import materialize
from releasegate.sources.snapshots import SNAPSHOT_KEY

LEAST_UNIQUE_PERCENT = 99
# One in so many values is counted first, which rules out most column sets.
FIRST_COUNTED = 4
SCHEMA = "table_name string, key_columns string, unique long, total long"


def _repeated(hashed: DataFrame, tried: dict[int, set[tuple]], first: bool) -> dict[tuple, int]:
    """Rows that share their values with others of their snapshot, for each table and
    column set ``tried``: those of the values counted first, or those of all others."""
    sets = sorted(set().union(*tried.values()))
    # A plain array of numbers keeps the generated code small enough to be compiled.
    each = hashed.select("table_name", F.posexplode(F.array(*[F.xxhash64(*s) for s in sets])).alias("set", "value"))
    counted = F.pmod("value", F.lit(FIRST_COUNTED)) == 0
    asked = F.lit([s in tried.get(table, ()) for table in range(max(tried) + 1) for s in sets])
    chosen = each.filter(counted if first else ~counted).filter(F.get(asked, F.col("table_name") * len(sets) + F.col("set")))
    alike = chosen.groupBy("table_name", "set", "value").agg(F.count("*").alias("n"))
    # At most one row for each table and set.
    rows = alike.filter("n > 1").groupBy("table_name", "set").agg(F.sum("n").alias("n")).collect()
    return {(row["table_name"], sets[row["set"]]): row["n"] for row in rows}


def likely_keys(qa: ReleaseQa) -> DataFrame:
    """The smallest column sets by which at least 99% of the rows are unique in their
    snapshot, for every table of the releases under review.

    Sets are tried by size. A set that holds a key is left out, as is every set once its
    table has no others, so the search ends early. All sets of one size are measured in
    two aggregations: the first counts a part of the values, and sets in which these
    alone repeat in too many rows are no keys and not counted further. Exactly repeated
    rows count once. Values are compared by hash.
    """
    wanted = materialize(both_sides(compared_tables(qa, VOLUME)).filter("in_review").select(*SNAPSHOT_KEY))
    tables = [row["table_name"] for row in wanted.select("table_name").distinct().collect()]
    found: list[tuple] = []
    for rows in wanted_rows(qa.store, wanted).values():
        columns = [c for c in rows.columns if c not in SNAPSHOT_KEY]
        # Grouping makes equal what counts as equal: NaNs, and both zeros.
        once = rows.groupBy(*SNAPSHOT_KEY, *columns).agg(F.lit(1))
        # Tables by number; with its snapshot in the hash, a value differs from those of others.
        number = (F.array_position(F.lit(tables), F.col("table_name")) - 1).cast("int").alias("table_name")
        hashed = materialize(once.select(number, *[F.xxhash64(*SNAPSHOT_KEY, c).alias(c) for c in columns]))
        totals = {row["table_name"]: row["count"] for row in hashed.groupBy("table_name").count().collect()}
        keys: dict[int, list[tuple]] = {table: [] for table in totals}
        for size in range(1, len(columns) + 1):
            tried = {t: {s for s in combinations(columns, size) if not any(set(key) <= set(s) for key in keys[t])} for t in totals}
            if not any(tried.values()):
                break
            repeated: Counter[tuple] = Counter()
            for first in (True, False):
                if any(tried.values()):
                    repeated.update(_repeated(hashed, tried, first))
                tried = {t: {s for s in own if 100 * (totals[t] - repeated[t, s]) >= LEAST_UNIQUE_PERCENT * totals[t]} for t, own in tried.items()}
            for table, own in tried.items():
                keys[table] += own
                found += [(tables[table], ", ".join(key), totals[table] - repeated[table, key], totals[table]) for key in own]
    return qa.spark.createDataFrame(found, SCHEMA).select("table_name", "key_columns", pct("unique", "total").alias("unique_pct"))
