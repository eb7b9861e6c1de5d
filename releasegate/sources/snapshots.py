"""Snapshot tables: every release of every dataset, tagged by
``database, schema, release``.

A snapshot is one profile table at one release of one dataset. Event tables
have a source table each; patient-level tables share ``patient_records`` and
patient-free tables share ``reference_records``, told apart by ``table_name``.
At scale the sources should be partitioned (or at least sorted) by the tag
columns, so the equality filters below prune files instead of scanning them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from releasegate.functions.text import folder_name
from releasegate.session import union_all

TAGS = ("database", "schema", "release")
SNAPSHOT_KEY = ("table_name",) + TAGS

# Profile table name -> source table, for tables with a source of their own.
EVENT_SOURCES = {
    "PHARMACY_EVENTS": "pharmacy_events",
    "MEDICAL_EVENTS": "medical_events",
    "INPATIENT_EVENTS": "inpatient_events",
    "NON_INPATIENT_EVENTS": "non_inpatient_events",
    "PHARMACY": "pharmacy_claims",
    "MEDICAL_HEADERS": "medical_headers",
    "MEDICAL_SERVICE_LINES": "medical_service_lines",
}
PATIENT_SOURCE = "patient_records"
REFERENCE_SOURCE = "reference_records"
SHARED_SOURCES = (PATIENT_SOURCE, REFERENCE_SOURCE)
# Catalog tables that are looked up at the same time.
OPENED_AT_ONCE = 16
ALL_SOURCES = tuple(EVENT_SOURCES.values()) + SHARED_SOURCES


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a pattern, in any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [m.getPath().toString() for m in matches or []]


def read_tagged(spark: SparkSession, *paths: str, **options: object) -> DataFrame:
    """Read Parquet folders, keeping tag columns as text.

    A folder partitioned by ``database/schema/release`` would have its
    partition values typed by inference (release ``20250509`` as a number,
    losing leading zeros and breaking text comparisons); re-reading with the
    inferred schema, tags as strings, keeps them text while Spark still
    prunes partitions on them.
    """
    frame = spark.read.options(**options).parquet(*paths)
    if all(isinstance(frame.schema[c].dataType, StringType) for c in TAGS if c in frame.columns):
        return frame
    fields = [
        StructField(f.name, StringType(), True) if f.name in TAGS else f for f in frame.schema.fields
    ]
    return spark.read.options(**options).schema(StructType(fields)).parquet(*paths)


class MissingSnapshotError(LookupError):
    """A snapshot has no rows."""


def source_of(table: str) -> tuple[str, bool]:
    """(source table, shared?) for a profile table name."""
    if table in EVENT_SOURCES:
        return EVENT_SOURCES[table], False
    if table.startswith("PATIENT_"):
        return PATIENT_SOURCE, True
    return REFERENCE_SOURCE, True


class SnapshotStore:
    """Access to the snapshot source tables.

    ``loader(source_name)`` returns the source as a DataFrame; use
    :meth:`parquet` for a folder of Parquet tables or :meth:`catalog` for
    catalog tables. Sources are loaded once per store.

    Where each snapshot is a table of its own, ``loader_of`` gives the loader that
    opens only some snapshots, told by table name, database, schema and release.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame | None],
        loader_of: Callable[[set[tuple]], Callable[[str], DataFrame | None]] | None = None,
    ):
        self.spark = spark
        self._loader = loader
        self._loader_of = loader_of
        self._frames: dict[str, DataFrame | None] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, directory: str) -> SnapshotStore:
        """Sources stored as ``<directory>/<source>.parquet`` or ``<directory>/<source>/``."""
        base = directory.rstrip("/")

        def load(name: str) -> DataFrame:
            try:
                return spark.read.parquet(f"{base}/{name}.parquet")
            except AnalysisException:
                return read_tagged(spark, f"{base}/{name}")

        return cls(spark, load)

    @classmethod
    def release_tables(cls, spark: SparkSession, root: str) -> SnapshotStore:
        """Every snapshot stored as a table of its own, in the folder
        ``<root>/database=<database>/schema=<schema>/table=<TABLE>_<release>``.

        The tables of one source are read by one scan. Their tags come from the
        folder names, so only the releases asked for are read, and after
        :meth:`only` their files aren't even opened. A column that some releases
        lack is NULL there.
        """
        folders = _folders(spark, f"{root.rstrip('/')}/database=*/schema=*/table=*")

        def loader_of(asked: set[tuple] | None) -> Callable[[str], DataFrame | None]:
            wanted = asked and {f"/database={folder_name(d)}/schema={folder_name(s)}/table={folder_name(f'{t}_{r}')}" for t, d, s, r in asked}
            found: dict[str, list[str]] = defaultdict(list)
            for path in folders:
                if wanted is None or path[path.rindex("/database=") :] in wanted:
                    found[source_of(path.rpartition("/table=")[2].rpartition("_")[0])[0]].append(path)
            return lambda name: load(found[name]) if name in found else None

        def load(paths: list[str]) -> DataFrame:
            rows = read_tagged(spark, *paths, basePath=root, mergeSchema=True)
            return rows.select(
                *[c for c in rows.columns if c not in (*TAGS, "table")],
                *[F.coalesce(c, F.lit("")).alias(c) for c in ("database", "schema")],
                F.substring_index("table", "_", -1).alias("release"),
                F.regexp_replace("table", "_[^_]*$", "").alias("table_name"),
            )

        return cls(spark, loader_of(None), loader_of)

    @classmethod
    def release_catalog(cls, spark: SparkSession, name: str = "`{database}`.`{schema}`.`{table}_{release}`") -> SnapshotStore:
        """Every snapshot stored as a catalog table of its own.

        ``name`` says how tables are named; in a catalog without schemas below its
        databases it may be ``"`{database}__{schema}`.`{table}_{release}`"``. Only
        the snapshots given to :meth:`only` are looked up and opened; a column that
        some of them lack is NULL there.
        """

        def open_table(asked: tuple) -> DataFrame | None:
            table, database, schema, release = (part.replace("`", "``") for part in asked)
            try:
                rows = spark.table(name.format(table=table, database=database, schema=schema, release=release))
            except AnalysisException:
                return None
            return rows.select("*", *[F.lit(value).alias(tag) for tag, value in zip(SNAPSHOT_KEY, asked, strict=True)])

        def loader_of(asked: set[tuple]) -> Callable[[str], DataFrame | None]:
            with ThreadPoolExecutor(OPENED_AT_ONCE) as pool:
                opened = zip(sorted(asked), pool.map(open_table, sorted(asked)), strict=True)
            found: dict[str, list[DataFrame]] = defaultdict(list)
            for (table, *_), rows in opened:
                if rows is not None:
                    found[source_of(table)[0]].append(rows)
            return lambda source: union_all(found[source], fill=True) if source in found else None

        return cls(spark, loader_of(set()), loader_of)

    @classmethod
    def catalog(cls, spark: SparkSession, namespace: str) -> SnapshotStore:
        """Sources stored as catalog tables ``<namespace>.<source>``."""
        return cls(spark, lambda name: spark.table(f"{namespace}.{name}"))

    def only(self, wanted: DataFrame) -> SnapshotStore:
        """The store for a job that needs no snapshots but ``wanted``, a small table
        with the snapshot key. Where a snapshot is a table, others aren't opened."""
        if self._loader_of is None:
            return self
        return self._narrowed({tuple(row) for row in wanted.select(*SNAPSHOT_KEY).distinct().collect()})

    def _narrowed(self, asked: set[tuple]) -> SnapshotStore:
        return SnapshotStore(self.spark, self._loader_of(asked), self._loader_of) if self._loader_of else self

    def source(self, name: str) -> DataFrame | None:
        """The source table, or None when it cannot be read."""
        if name not in self._frames:
            try:
                self._frames[name] = self._loader(name)
            except AnalysisException:
                self._frames[name] = None
        return self._frames[name]

    def columns(self, table: str) -> set[str]:
        """Column names of a profile table's source (schema only, no scan)."""
        src = self.source(source_of(table)[0])
        return set() if src is None else set(src.columns)

    def frame(self, table: str) -> DataFrame | None:
        """All snapshots of one profile table, with a ``table_name`` column."""
        name, shared = source_of(table)
        src = self.source(name)
        if src is None:
            return None
        if shared:
            return src.filter(F.col("table_name") == F.lit(table))
        return src.withColumn("table_name", F.lit(table))

    def read_snapshot(self, table: str, database: str, schema: str, suffix: str) -> DataFrame:
        """One profile table at one release of one dataset: its own columns,
        values unchanged, repeated rows kept. A snapshot with no rows is
        missing and raises :class:`MissingSnapshotError`."""
        frame = self._narrowed({(table, database, schema, suffix)}).frame(table)
        if frame is None:
            raise MissingSnapshotError(f"missing table {table}_{suffix}")
        rows = frame.filter(
            (F.col("database") == F.lit(database))
            & (F.col("schema") == F.lit(schema))
            & (F.col("release") == F.lit(suffix))
        )
        own = [c for c in rows.columns if c not in TAGS and c != "table_name"]
        snapshot = rows.select(*own)
        if snapshot.isEmpty():
            raise MissingSnapshotError(f"missing table {table}_{suffix}")
        return snapshot
