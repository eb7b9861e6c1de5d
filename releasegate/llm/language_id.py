"""Language of a text by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes, whose counts
are learned once and then frozen. A byte that the longest context has not seen
costs an escape, and the next shorter context tries. It leaves out the bytes
that the longer one has seen, since they would not have escaped; so text unlike
the learned one stays cheaper than random bytes. The language that needs the
fewest bits for the whole text wins.

With frozen counts the cost of a byte depends on nothing but itself and the
three bytes before, so costs are looked up for all positions of many texts at
once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasegate.llm.tables import text_slices

ORDER = 3
# The trees are fitted to about this many documents of each language, chosen by
# a hash of doc_id. They keep every sequence of four bytes in them.
SAMPLE = 2_000
UNKNOWN = "und"
START = b"\n" * ORDER
# Frequent pairs of bytes, which have a table of their own.
PAIRS = 2_048
# Bits a byte up to which a text counts as one of a known language. Held-out texts
# need 2, clean ones with another vocabulary 6 to 10, random letters 11 or more.
MOST_BITS = 10.5
# Text length from which the score no longer grows more certain.
CERTAIN_BYTES = 100


def _wide(part: np.ndarray, order: int) -> np.ndarray:
    """The last ``order + 1`` bytes of packed sequences."""
    return part & np.uint32((1 << 8 * (order + 1)) - 1)


class ContextTrees:
    """Code lengths in bits of every language for sequences of four bytes."""

    def __init__(self, languages: list[str], rows: list[tuple[int, int, int]]):
        """``rows`` hold a language's number, a packed sequence and its count."""
        self.languages = languages
        number, sequences, counts = np.array(rows, np.int64).reshape(-1, 3).T
        sequences = sequences.astype(np.uint32)
        # By order: known sequences with their bits, contexts with their escapes.
        self.known: list[tuple[np.ndarray, np.ndarray]] = []
        self.escapes: list[tuple[np.ndarray, np.ndarray]] = []
        shorter = None
        for order in range(ORDER + 1):
            keys, place = np.unique(_wide(sequences, order), return_inverse=True)
            contexts, parent = np.unique(keys >> np.uint32(8), return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, (place, number), counts)
            total, distinct = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, parent, seen)
            np.add.at(distinct, parent, seen > 0)
            size = np.maximum(total + distinct, 1)
            escape = np.where(distinct > 0, -np.log2(np.maximum(distinct, 1) / size), 0)
            # What the next context leaves out makes all its codes shorter by the
            # same bits, which are taken off the escape.
            left_out = np.zeros_like(total)
            if shorter is None:
                whole, left_out = np.full_like(total, 256), distinct
            else:
                counts_below, sizes_below = shorter
                below = np.searchsorted(self.known[-1][0], _wide(keys, order - 1))
                np.add.at(left_out, parent, np.where(seen > 0, counts_below[below], 0))
                whole = np.empty_like(total)
                whole[parent] = sizes_below[below]
            escape += np.where(distinct > 0, np.log2(np.maximum(whole - left_out, 1) / np.maximum(whole, 1)), 0)
            shorter = seen, size[parent]
            self.escapes.append((contexts, escape))
            below = escape[parent] + self._bits(keys, order - 1)
            self.known.append((keys, np.where(seen > 0, -np.log2(np.maximum(seen, 1) / size[parent]), below)))
        self._index()

    def _bits(self, sequences: np.ndarray, order: int) -> np.ndarray:
        """Bits of each sequence's last byte from contexts of ``order`` bytes."""
        bits = np.zeros((len(sequences), len(self.languages)))
        left = np.arange(len(sequences))
        for k in range(order, -1, -1):
            (keys, costs), (contexts, escapes) = self.known[k], self.escapes[k]
            for table, values, wanted in ((keys, costs, _wide(sequences[left], k)), (contexts, escapes, _wide(sequences[left], k) >> np.uint32(8))):
                at = np.minimum(np.searchsorted(table, wanted), max(len(table) - 1, 0))
                hit = table[at] == wanted if len(table) else np.zeros(len(wanted), bool)
                if values is costs:
                    bits[left[hit]] += values[at[hit]]
                    missed = ~hit
                else:
                    bits[left[hit & missed]] += values[at[hit & missed]]
            left = left[missed]
        bits[left] += 8
        return bits

    def _index(self) -> None:
        """Rows of known sequences by their two halves, if both are frequent."""
        keys = self.known[ORDER][0]
        halves, counts = np.unique(np.concatenate([keys >> np.uint32(16), keys & np.uint32(0xFFFF)]), return_counts=True)
        common = halves[np.argsort(-counts, kind="stable")[: PAIRS - 1]]
        self.pair = np.zeros(1 << 16, np.int32)
        self.pair[common] = np.arange(1, len(common) + 1)
        self.width = len(common) + 1
        self.row = np.full(self.width**2, -1, np.int32)
        high, low = self.pair[keys >> np.uint32(16)], self.pair[keys & np.uint32(0xFFFF)]
        both = (high > 0) & (low > 0)
        self.row[high[both] * self.width + low[both]] = np.flatnonzero(both)
        self.costs = self.known[ORDER][1].astype(np.float32)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text."""
        data = np.frombuffer(b"".join(START + x for x in texts) + b"\n", np.uint8)
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        number = self.pair[pairs]
        rows = self.row[number[:-2] * self.width + number[2:]]
        bits = self.costs[rows]
        if len(missing := np.flatnonzero(rows < 0)):
            sequences = pairs[missing].astype(np.uint32) << 16 | pairs[missing + 2]
            distinct, place = np.unique(sequences, return_inverse=True)
            bits[missing] = self._bits(distinct, ORDER)[place]
        # Row i costs byte i + 3, so a text's rows start where its prefix does.
        sizes = np.array([len(x) for x in texts])
        starts = np.cumsum(sizes + ORDER) - sizes - ORDER
        sums = np.add.reduceat(bits, np.stack([starts, starts + sizes], axis=1).ravel(), axis=0, dtype=np.float64)[::2]
        return np.where(sizes[:, None] > 0, sums, 0)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """Language, score and bits a byte of each text."""
        if not self.languages:
            return [(UNKNOWN, 0.0, 8.0)] * len(texts)
        coded = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
        lengths, out = self.code_lengths(coded), []
        for text, data, bits in zip(texts, coded, lengths, strict=True):
            if not any(map(str.isalpha, text or "")):
                out.append((UNKNOWN, 0.0, 8.0))
                continue
            best = int(bits.argmin())
            excess = (bits - bits[best]) * min(1, CERTAIN_BYTES / len(data))
            out.append((self.languages[best], float(1 / np.exp2(-excess).sum()), float(bits[best] / len(data))))
        return out


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of four bytes in each language's texts."""
    for batch in text_slices(batches, "text"):
        for language, texts in pa.table(batch.columns, batch.schema.names).group_by("lang").aggregate([("text", "list")]).select(["lang", "text_list"]).to_pandas().itertuples(index=False):
            data = np.frombuffer(b"".join(START + x.encode() for x in texts), np.uint8).astype(np.uint32)
            packed = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
            found, counts = np.unique(packed, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found)), pa.array(found, pa.int64()), pa.array(counts, pa.int64())], ["lang", "sequence", "n"])


def learn(labelled: DataFrame, sample: int = SAMPLE) -> ContextTrees:
    """Fit trees to ``labelled (doc_id, text, lang)``.

    Rows with a null text or lang teach nothing. Of each language about
    ``sample`` documents are used, whole.
    """
    labelled = labelled.where("text is not null and lang is not null and doc_id is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], [])
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = chosen.select("lang", "text").mapInArrow(_count, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    rows = counts.orderBy("lang", "sequence").toPandas()
    return ContextTrees(languages, list(zip(rows["lang"].map(languages.index), rows["sequence"], rows["n"], strict=True)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of all, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` (0 to 1, by how much the
    other languages need more bits) and ``bits_per_byte`` of every whole text of
    ``docs (doc_id, text)``.

    A text that is null or has no letter is ``und`` with score 0. Ties go to the
    first language by name. Every row gives one row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            languages, scores, bits = zip(*shared.value.predict(batch.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(languages), pa.array(scores), pa.array(bits)], ["doc_id", "held_out", "lang_pred", "score", "bits_per_byte"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double, bits_per_byte double"
    )


def with_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """The rows of ``docs (text, lang)`` in a known language, with all columns; a null
    ``lang`` becomes the predicted language.

    Rejected are null and empty texts, texts without letters and those for which every
    language needs more than ``MOST_BITS`` bits a byte. Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = shared.value.predict(batch.column("text").to_pylist())
            place, known = batch.schema.get_field_index("lang"), [name != UNKNOWN and bits <= MOST_BITS for name, _, bits in found]
            named = pc.coalesce(batch.column(place), pa.array([name for name, *_ in found], batch.schema.types[place]))
            yield batch.set_column(place, batch.schema.field(place), named).filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
