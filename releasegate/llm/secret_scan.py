"""Secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments to names such as ``password``, access keys, and
long runs of hex digits. Everything else is found by entropy: a window slides
over each long unbroken string, and its Shannon entropy is kept up to date by
adjusting two character counts a step. Limits depend on the characters the
string uses, and one window at the limit makes the whole string a secret.
Strings on the allow-list are left alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.llm.tables import text_slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")

WINDOW = 24
# Bits a character, by the characters that a string uses: what 99.5% of random
# strings of a window's length reach. That of upper is for capitals and 2 to 7.
LIMITS = {"hex": 2.95, "lower": 3.55, "upper": 3.45, "mixed": 3.8}
CLASSES = {"hex": re.compile("[0-9a-f]+|[0-9A-F]+"), "lower": re.compile("[^A-Z]+"), "upper": re.compile("[^a-z]+")}
# Never secrets: words and names without digits or without letters, UUIDs,
# paths and dashed names made of short plain words, which may end in a number,
# placeholders.
# A word can be read in one way only, so long strings of them take linear time.
WORD = "(?:[A-Za-z]{1,20}[0-9]{0,4}|[0-9]{0,8})"
# What may stand beside a known shape without being part of a secret.
LABEL = re.compile(rf"(?:0x|{WORD}(?:[/_=+-]{WORD})+)?")
ALLOWED = re.compile(
    r"[^0-9]*|[^A-Za-z]*"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    rf"|{WORD}(?:[/_=+-]{WORD})+"
    r"|.*(?i:example|sample|placeholder|changeme).*",
    re.DOTALL,
)
_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def is_random(text: str) -> bool:
    """Whether the entropy of any window of an unbroken string reaches the limit
    of the string's character class."""
    limit = LIMITS[next((name for name, chars in CLASSES.items() if chars.fullmatch(text)), "mixed")]
    # The entropy of a window is log2(WINDOW) - sum(n * log2(n)) / WINDOW.
    most = WINDOW * (math.log2(WINDOW) - limit)
    counts: dict[str, int] = {}
    total = 0.0
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += _TERMS[n + 1] - _TERMS[n]
        counts[char] = n + 1
        if i + 1 < WINDOW:
            continue
        if total <= most:
            return True
        first = text[i + 1 - WINDOW]
        n = counts[first]
        total += _TERMS[n - 1] - _TERMS[n]
        counts[first] = n - 1
    return False


def scan(text: str) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` by start, then by kind.

    A random string that holds a known shape is reported too, whole, unless the
    rest of it is plain words, as in ``sha1-`` before a digest.
    """
    assigned = [m.span() for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found = [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted(x[1:] for x in found)
    found += [("assign", *x) for x in assigned]
    # An assignment covers its value to the end; what stands before it is a
    # string of its own.
    bounds = [0, *(x for span in assigned for x in span), len(text)]
    at = covered = 0
    for match in (m for a, b in zip(bounds[::2], bounds[1::2], strict=True) for m in CANDIDATE.finditer(text, a, b)):
        start, end = match.span()
        rest, here = [], max(start, covered)
        while at < len(known) and known[at][0] < end:
            rest.append(text[here : known[at][0]])
            here = covered = max(here, known[at][1])
            at += 1
        rest.append(text[here:end])
        if not all(map(LABEL.fullmatch, rest)) and not ALLOWED.fullmatch(match[0]) and is_random(match[0]):
            found.append(("random", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _written(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every whole text of ``docs (doc_id, text)``.

    Returns ``doc_id``, a count for each known shape (``n_assign``, ``n_access``,
    ``n_hex``), ``base_spans`` with those and ``spans`` with all, as
    ``kind:start:end`` in code points, end exclusive, joined by commas. A null
    text counts as empty. Every row gives one row; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [scan(x or "") for x in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS[:3]]
            base = pa.array([_written(s for s in spans if s[0] != "random") for spans in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, base.cast(pa.string()), pa.array(map(_written, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"],
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def masked(text: str, mark: str = "[SECRET]") -> str:
    """The text with every span replaced; spans that overlap give one mark."""
    out, at = [], 0
    for _, start, end in scan(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced and ``n_chars``, if there,
    counted anew for the texts that changed; nothing else changes. Null and empty texts
    and repeated rows stay as they are."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            old = batch.column("text").to_pylist()
            new = [x and masked(x) for x in old]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array(new, batch.schema.field("text").type)
            if "n_chars" in columns:
                sizes = [n if a == b else len(b) for n, a, b in zip(columns["n_chars"].to_pylist(), old, new, strict=True)]
                columns["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
