"""The dataset registry: one row per dataset to check, typed by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasegate.functions.text import strip_ws
from releasegate.sources.csvfmt import READ_OPTIONS

REGISTRY_COLUMNS = ("Database", "Schema", "Fabric", "Status", "Email")
REGISTRY_SCHEMA = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)


class RegistryError(ValueError):
    """The registry lacks a required column."""


def normalize_registry(raw: DataFrame) -> DataFrame:
    """Select the registry columns by name and fill the optional ones.

    Database and Schema are required and copied unchanged. Fabric and Status
    become the empty string when NULL or absent; Email is stripped of
    surrounding white space and NULL or absent gives the empty string.
    Extra columns are dropped; repeated rows stay.
    """
    present = set(raw.columns)
    missing = [c for c in ("Database", "Schema") if c not in present]
    if missing:
        raise RegistryError(f"registry lacks required column(s): {', '.join(missing)}")

    def optional(name: str) -> F.Column:
        if name in present:
            return F.coalesce(F.col(name).cast("string"), F.lit(""))
        return F.lit("")

    return raw.select(
        F.col("Database").cast("string").alias("Database"),
        F.col("Schema").cast("string").alias("Schema"),
        optional("Fabric").alias("Fabric"),
        optional("Status").alias("Status"),
        F.coalesce(strip_ws(optional("Email")), F.lit("")).alias("Email"),
    )


def read_registry(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the registry file by header name, without type inference.

    ``fmt`` is 'csv' or 'parquet'; by default it follows the file extension
    (CSV unless the path ends in '.parquet'). CSV cells are kept as written:
    no white space is dropped by the reader, and a quoted empty cell stays
    the empty string. Quotes inside cells are doubled, as RFC 4180 has it.
    """
    kind = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if kind == "csv":
        raw = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    else:
        raw = spark.read.format(kind).load(path)
    return normalize_registry(raw)
