"""Report writers. Every report is header-bearing CSV text, and every writer
returns what it wrote read back, so callers can verify a round trip.

Layout under a report root:

* ``details/database=<db>/schema=<schema>/`` - one folder per checked
  dataset; a rerun replaces the folders of its datasets only (dynamic
  partition overwrite), never appends a second copy.
* ``alerts/run=<run id>/database=<db>/schema=<schema>/`` - per run, so old
  alerts never mix in; datasets without alerts get no folder.
* ``summary/run=<run id>/``, ``digest/run=<run id>/`` - one file per run.
* ``outbox/run=<run id>/`` - messages to owners, as JSON lines.
* ``registry/version=<run id>/`` - one file per saved registry version,
  written last; the input registry is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasegate.sources.csvfmt import READ_OPTIONS, WRITE_OPTIONS
from releasegate.sources.registry import REGISTRY_COLUMNS, REGISTRY_SCHEMA, read_registry

PARTITIONS = ("database", "schema")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report folder written by this module with a known schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def _write(df: DataFrame, path: str, partitioned: bool, dynamic: bool = False) -> None:
    writer = df.write.options(**WRITE_OPTIONS).mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partitioned:
        writer = writer.partitionBy(*PARTITIONS)
    writer.csv(path)


def _read_partitioned(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    body = [f for f in df.schema.fields if f.name not in PARTITIONS]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in body] + ["database string", "schema string"]
    )
    back = (
        spark.read.options(**READ_OPTIONS)
        .option("basePath", path)
        .schema(schema)
        .csv(path)
    )
    # An empty name has the folder of NULL, which no dataset is called.
    return back.select(*[F.coalesce(c, F.lit("")).alias(c) if c in PARTITIONS else c for c in df.columns])


def write_details(details: DataFrame, path: str) -> DataFrame:
    """Write detail rows, one folder per (database, schema), replacing only
    the datasets present in ``details``; return them read back."""
    _write(details, path, partitioned=True, dynamic=True)
    datasets = details.select(*PARTITIONS).distinct()
    return _read_partitioned(details, path).join(datasets, list(PARTITIONS), "left_semi")


def write_alerts(alerts: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write one run's alerts under ``<root>/run=<run_id>``, one folder per
    dataset with alerts; return them read back."""
    path = alerts_location(root, run_id)
    _write(alerts, path, partitioned=True)
    return _read_partitioned(alerts, path)


def alerts_location(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run={run_id}"


def write_summary(summary: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write the run summary as a single file under ``<root>/run=<run_id>``.
    The summary has one row per dataset, so one task writes it."""
    path = f"{root.rstrip('/')}/run={run_id}"
    _write(summary.repartition(1), path, partitioned=False)
    return read_csv(summary.sparkSession, path, _ddl(summary))


def write_digest(digest: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write the owner records of one run under ``<root>/run=<run_id>``; return
    them read back."""
    path = f"{root.rstrip('/')}/run={run_id}"
    _write(digest.repartition(1), path, partitioned=False)
    return read_csv(digest.sparkSession, path, _ddl(digest))


def write_outbox(messages: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write one run's messages as JSON lines under ``<root>/run=<run_id>``,
    replacing those of an earlier delivery of the same run; return them read back."""
    path = f"{root.rstrip('/')}/run={run_id}"
    messages.repartition(1).write.mode("overwrite").json(path)
    return messages.sparkSession.read.schema(messages.schema).json(path)


def write_registry(registry: DataFrame, root: str, version: str) -> tuple[DataFrame, str]:
    """Write a registry version under ``<root>/version=<version>`` as one
    CSV file; return it read back (by header name) and its path."""
    path = f"{root.rstrip('/')}/version={version}"
    _write(registry.select(*REGISTRY_COLUMNS).repartition(1), path, partitioned=False)
    back = read_csv(registry.sparkSession, path, REGISTRY_SCHEMA)
    return back.select(
        "Database", "Schema",
        F.coalesce("Fabric", F.lit("")).alias("Fabric"),
        F.coalesce("Status", F.lit("")).alias("Status"),
        F.coalesce("Email", F.lit("")).alias("Email"),
    ), path


def latest_registry_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest saved registry version under ``root``, if any.
    Versions are named so that their text order is their time order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return None
    names = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith("version=") and fs.exists(done):
            names.append(name)
    return f"{root.rstrip('/')}/{max(names)}" if names else None


def read_saved_registry(spark: SparkSession, path: str) -> DataFrame:
    """A registry version written by :func:`write_registry`."""
    return read_registry(spark, path, fmt="csv")
