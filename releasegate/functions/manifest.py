"""Manifest parsing: the table names a run produced, and its release suffix.

A manifest (``table_info``) is free text written by the delivery tooling: a
JSON object or list, the same shapes with single-quoted strings, a nested
object, a list of objects, a quoted name, or junk. Everything here is built
from Spark's JSON functions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRING = "STRING"
_MARKER = "end of manifest"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _inner_strings(text: Column) -> Column:
    """String values of a JSON object given as text, in key order."""
    pairs = F.arrays_zip(
        F.map_values(F.from_json(text, "map<string,string>")).alias("s"),
        F.map_values(F.from_json(text, "map<string,variant>")).alias("v"),
    )
    strings = F.filter(pairs, lambda z: F.schema_of_variant(z["v"]) == F.lit(_STRING))
    return F.coalesce(F.transform(strings, lambda z: z["s"]), F.array().cast("array<string>"))


def _opened(value: Column, type_name: Column) -> Column:
    """Names one manifest element contributes: itself if a string, the string
    values of an object (one level), nothing otherwise."""
    empty = F.array().cast("array<string>")
    return (
        F.when(type_name == F.lit(_STRING), F.array(value))
        .when(type_name.startswith("OBJECT"), _inner_strings(value))
        .otherwise(empty)
    )


_PARSED = ("_mf_obj_text", "_mf_obj_variant", "_mf_list_text", "_mf_list_variant", "_mf_lone")


def with_manifest_names(df: DataFrame, table_info: str = "table_info", alias: str = "names") -> DataFrame:
    """Add the table names a manifest holds, in written order, as ``array<string>``.

    An object gives its values in key order (a repeated key counts once, at
    its first place, with its last value), a list its elements, a lone
    quoted string itself. One level is opened: an object inside the object,
    or an object element of the list, gives its string values. Numbers,
    booleans, nulls, deeper nesting and unparseable text (bare names,
    tuples, trailing commas) give nothing. Names are not trimmed.

    The text is parsed once per row in its own projection, so the array
    functions below work on parsed columns instead of parsing again for
    every element.
    """
    # Between brackets and before a marker, a manifest with anything after its
    # first value doesn't give exactly two elements, the marker last.
    marked = F.from_json(F.concat(F.lit("["), F.col(table_info), F.lit(f', "{_MARKER}"]')), "array<string>")
    alone = (F.size(marked) == 2) & (F.try_element_at(marked, F.lit(2)) == F.lit(_MARKER))
    text = F.when(alone, F.col(table_info))
    parsed = df.select(
        "*",
        F.from_json(text, "map<string,string>").alias(_PARSED[0]),
        F.from_json(text, "map<string,variant>").alias(_PARSED[1]),
        F.from_json(text, "array<string>").alias(_PARSED[2]),
        F.from_json(text, "array<variant>").alias(_PARSED[3]),
        F.when(text.rlike(r"\A\s*[\"']"), F.get_json_object(text, "$")).alias(_PARSED[4]),
    )
    obj_text, obj_variant, list_text, list_variant, lone = (F.col(c) for c in _PARSED)
    empty = F.array().cast("array<string>")

    with_entries = parsed.withColumn(
        "_mf_entries",
        F.arrays_zip(
            F.map_keys(obj_text).alias("k"),
            F.map_values(obj_text).alias("s"),
            F.transform(F.map_values(obj_variant), lambda v: F.schema_of_variant(v)).alias("t"),
        ),
    )
    entries = F.col("_mf_entries")

    def last_of(e: Column) -> Column:
        return F.element_at(F.filter(entries, lambda x: x["k"] == e["k"]), -1)

    firsts = F.filter(entries, lambda e, i: F.array_position(F.map_keys(obj_text), e["k"]) == i + 1)
    from_object = F.flatten(F.transform(firsts, lambda e: _opened(last_of(e)["s"], last_of(e)["t"])))
    from_list = F.flatten(
        F.zip_with(list_text, list_variant, lambda s, v: _opened(s, F.schema_of_variant(v)))
    )
    names = F.coalesce(
        F.when(entries.isNotNull() & obj_variant.isNotNull(), from_object),
        F.when(list_text.isNotNull() & list_variant.isNotNull(), from_list),
        F.when(lone.isNotNull() & obj_text.isNull() & list_text.isNull(), F.array(lone)),
        empty,
    )
    return with_entries.withColumn(alias, names).drop(*_PARSED, "_mf_entries")


def table_suffix(name: Column | str) -> Column:
    """Text after the last underscore of a table name, NULL if none or empty.

    ``T_20240201`` gives ``20240201``, ``MEDICAL_EVENTS`` gives ``EVENTS``,
    ``PLANS`` and ``T_`` give NULL.
    """
    c = _col(name)
    return F.when(c.contains("_"), F.nullif(F.substring_index(c, "_", -1), F.lit("")))


def manifest_suffix(table_info: Column | str, names: Column | str) -> Column:
    """The release suffix a run's manifest names (``names`` as
    :func:`with_manifest_names` gives them).

    The suffix of the first name that has one, in manifest order; failing
    that, the suffix of the raw text; kept only if it is ASCII letters and
    digits, so that nothing else can reach a table name.
    """
    raw = _col(table_info)
    suffixes = F.filter(F.transform(_col(names), table_suffix), lambda s: s.isNotNull())
    chosen = F.coalesce(F.try_element_at(suffixes, F.lit(1)), table_suffix(raw))
    return F.when(chosen.rlike(r"\A[A-Za-z0-9]+\z"), chosen)


def manifest_table_list(names: Column | str) -> Column:
    """Manifest names joined by ',' with no spaces; empty text for no names."""
    return F.coalesce(F.array_join(_col(names), ","), F.lit(""))
