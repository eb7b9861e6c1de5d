"""Packing documents into training sequences of a fixed capacity.

Documents are taken from long to short. Open sequences are ordered by the room
they have left, and each carries two bitmaps: sources that have reached their
share of it, and groups of duplicates it already holds. The search starts at
the tightest sequence that has room and goes on to the next until one is
compatible; if none is, a new one opens.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.llm.byte_bpe import ByteBpe, shared_encoder
from releasegate.llm.tables import broadcast_file, saved, text_slices

CAPACITY = 32_768
PER_SOURCE = 4
# Sequences and documents that a task handles. At worst each document needs a
# sequence of its own, so the latter also bounds those that are open at a time.
TASK_SEQUENCES = 1_000
TASK_ROWS = 20_000
# Partitions that the groups of sequences are dealt to; each is packed on its own.
PARTITIONS = 10_000
# Tokens in a sequence of packed texts.
TOKENS = 8_192


class Sequence:
    def __init__(self, number: int):
        self.number, self.count, self.sources, self.clusters = number, 0, 0, 0
        self.by_source: Counter[int] = Counter()


class Packer:
    """Fills sequences for one task; ``place`` wants pieces from long to short."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.order: list[tuple[int, int]] = []  # (room left, number) of open sequences
        self.open: dict[int, Sequence] = {}
        self.bits: dict[tuple[str, object], int] = {}
        self.opened = 0
        # The last piece's length and bits, and the first sequence that another
        # like it has to try: those before it stay incompatible.
        self.last: tuple[tuple[int, int, int], tuple[int, int]] = ((-1, 0, 0), (0, 0))

    def _bit(self, kind: str, value: object) -> int:
        """A bit for a source or cluster; none for null, which conflicts with
        nothing."""
        return 0 if value is None else 1 << self.bits.setdefault((kind, value), len(self.bits))

    def place(self, length: int, source: object, cluster: object) -> tuple[int, int, int]:
        """Sequence number, place in it and offset of a piece."""
        a, b = self._bit("source", source), self._bit("cluster", cluster)
        like, untried = self.last
        first = max((length, 0), untried) if like == (length, a, b) else (length, 0)
        for at in range(bisect_left(self.order, first), len(self.order)):
            room, number = self.order[at]
            found = self.open[number]
            if not (found.sources & a or found.clusters & b):
                del self.order[at]
                break
        else:
            room, found = self.capacity, Sequence(self.opened)
            self.open[found.number] = found
            self.opened += 1
        slot = found.count
        found.count += 1
        found.clusters |= b
        if a:
            found.by_source[a] += 1
            if found.by_source[a] >= self.per_source:
                found.sources |= a
        insort(self.order, (room - length, found.number))
        self.last = (length, a, b), (room, found.number + 1) if b else (room - length, found.number)
        if self.order[0][0] == 0:
            del self.open[self.order.pop(0)[1]]
        if not self.order:
            self.bits.clear()
        return found.number, slot, self.capacity - room


def pack(items: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Pack ``items (doc_id, source, cluster, length)`` by best fit.

    No sequence holds two documents of one cluster or more than ``per_source``
    of one source. A document longer than ``capacity`` is cut into full
    sequences of its own and a rest, which is packed like others. Returns
    ``sequence_id``, ``slot`` and ``offset`` within it, ``doc_id``, ``start``
    (where the piece starts in the document) and ``length``, one row for each
    piece, so lengths add up to those of the input. A null length counts as 0;
    null sources and clusters conflict with nothing. Repeated rows are packed
    each. Other columns are ignored.
    """
    length = F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0))
    items = saved(items.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "cluster", length.alias("length")), "items")
    total, rows = items.agg(F.sum("length"), F.count("*")).first()
    tasks = max(1, -(-(total or 0) // (capacity * TASK_SEQUENCES)), -(-rows // TASK_ROWS))
    full = F.floor(F.col("length") / capacity)
    rest = F.col("length") - full * capacity
    numbers = F.when(full > 0, F.sequence(F.lit(0), full - 1)).otherwise(F.array().cast("array<long>"))
    pieces = F.concat(
        F.transform(numbers, lambda i: F.struct((i * capacity).alias("start"), F.lit(capacity).cast("long").alias("size"))),
        F.when((rest > 0) | (full == 0), F.array(F.struct((full * capacity).alias("start"), rest.alias("size")))).otherwise(F.array()),
    )
    schema = pa.schema([(x, pa.int64()) for x in ("sequence_id", "slot", "offset", "doc_id", "start", "length")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, current = Packer(capacity, per_source), None
        for batch in batches:
            rows = []
            for task, doc_id, source, cluster, start, size in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if task != current:
                    packer, current = Packer(capacity, per_source), task
                number, slot, offset = packer.place(size, source, cluster)
                rows.append((number * tasks + task, slot, offset, doc_id, start, size))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 6, schema=schema)

    return (
        items.select("doc_id", "source", "cluster", F.inline(pieces))
        .select(F.pmod(F.xxhash64("doc_id", "start"), F.lit(tasks)).cast("int").alias("task"), "doc_id", "source", "cluster", "start", "size")
        .repartitionById(min(tasks, PARTITIONS), F.col("task") % min(tasks, PARTITIONS))
        .sortWithinPartitions("task", F.desc("size"), "source", "cluster", "doc_id", "start")
        .mapInArrow(run, ", ".join(f"{x} long" for x in schema.names))
    )


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Pack ``docs (doc_id, text, source)``, measured in UTF-8 bytes. Documents
    with equal texts are duplicates; empty and null ones are not."""
    cluster = F.when(F.octet_length("text") > 0, F.xxhash64("text"))
    return pack(docs.select("doc_id", "source", cluster.alias("cluster"), F.octet_length("text").alias("length")), capacity, per_source)


def text_pieces(encoder: ByteBpe, texts: list[str], most: int) -> list[list[tuple[str, int]]]:
    """Each text in pieces of at most ``most`` tokens, with their token counts. A longer
    text is halved, before a blank if there is one, until its pieces fit."""
    found = []
    for text, tokens in zip(texts, map(len, encoder.encode(texts)), strict=True):
        if tokens <= most or len(text) < 2:
            found.append([(text, tokens)])
            continue
        middle = len(text) // 2
        cut = text.find(" ", middle, -1)
        cut = cut if cut > 0 else text.rfind(" ", 1, middle)
        cut = cut if cut > 0 else middle
        first, second = text_pieces(encoder, [text[:cut], text[cut:]], most)
        found.append(first + second)
    return found


def pack_texts(docs: DataFrame, ranks_path: str, capacity: int = TOKENS, per_source: int = PER_SOURCE) -> DataFrame:
    """Training sequences of at most ``capacity`` tokens that hold every text of
    ``docs (doc_id, text, lang, source)``.

    Returns a row for each piece: ``sequence_id``, ``slot`` and ``offset`` (in tokens)
    say where it goes; ``doc_id``, ``part`` (from 0), ``lang``, ``source``, ``text`` and
    ``n_tokens`` what it is. Pieces with equal texts don't share a sequence. A null
    text counts as empty and keeps its row, as do repeated rows; other columns are
    ignored. An empty table gives an empty result.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_path)
    names = ["doc_id", "lang", "source", "part", "text", "n_tokens"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks.value)
        for batch in text_slices(batches, "text"):
            found = text_pieces(encoder, [text or "" for text in batch.column("text").to_pylist()], capacity)
            rows = pa.array([i for i, pieces in enumerate(found) for _ in pieces], pa.int64())
            whole = [batch.column(c).take(rows) for c in ("doc_id", "lang", "source")]
            own = [(part, *piece) for pieces in found for part, piece in enumerate(pieces)]
            kinds = (pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([*whole, *(pa.array([x[i] for x in own], kind) for i, kind in enumerate(kinds))], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
    pieces = texts.mapInArrow(cut, "doc_id long, lang string, source string, part int, text string, n_tokens long")
    pieces = saved(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    cluster = F.when(F.col("n_tokens") > 0, F.xxhash64("text"))
    places = pack(pieces.select(F.col("piece").alias("doc_id"), "source", cluster.alias("cluster"), F.col("n_tokens").alias("length")), capacity, per_source)
    return places.select(F.col("doc_id").alias("piece"), "sequence_id", "slot", "offset").join(pieces, "piece").select("sequence_id", "slot", "offset", *names)
