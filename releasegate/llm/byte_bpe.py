"""Byte-level BPE: encoding whole texts to token ids, and decoding them.

The text is split before merging as this pattern would split it, but by array
operations instead of a regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character has a class, which depends on itself and the one or two after
it. A class is a function from the splitter's state before the character to
the state after it. Composing such functions is associative and there are few
of them, so a table of compositions lets all states be computed as a prefix
scan over blocks. Slices seen before have their ids in a cache; the others are
merged together, one pair of each slice at a time.
"""

from __future__ import annotations

import base64
import functools
import heapq
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.llm.tables import broadcast_file, text_slices

STATES = END, LETTERS, NUMBERS, OTHERS, SPACES, GLUE, ONE_MORE, TWO_MORE = range(8)
# Classes: a gap between texts; a letter; a number; another visible character;
# white space before white space or the end; a blank, or other white space,
# before a visible character; an apostrophe before one of s t m d, or re ve ll.
CLASSES = GAP, LETTER, NUMBER, OTHER, INNER, BLANK, LAST, SHORT, LONG = range(9)
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLOCK = 64
# Characters of slices whose ids are kept; a slice counts as 50 more.
CACHE = 20_000_000
# Slices of more bytes are merged one by one with a heap.
WIDE = 48


def _step(state: int, kind: int) -> tuple[int, bool]:
    """State after a character, and whether a slice starts at it."""
    if kind in (GAP, LAST):
        return END, True
    if kind == BLANK:
        return GLUE, True
    if kind == INNER:
        return SPACES, state != SPACES
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (END if state == ONE_MORE else ONE_MORE), False
    run = {LETTER: LETTERS, NUMBER: NUMBERS}.get(kind, OTHERS)
    if kind in (SHORT, LONG) and state not in (OTHERS, GLUE):
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    return run, state not in (run, GLUE)


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function of each class, results of each function by state, compositions,
    and slice starts by state and class."""
    functions = [tuple(_step(s, k)[0] for s in STATES) for k in CLASSES]
    known = list(dict.fromkeys([tuple(STATES), *functions]))
    for f in known:  # grows while it is read, until nothing new appears
        for g in functions:
            if (h := tuple(g[x] for x in f)) not in known:
                known.append(h)
    number = {f: i for i, f in enumerate(known)}
    after = np.array([[number[tuple(g[x] for x in f)] for g in known] for f in known], np.uint8)
    starts = np.array([[_step(s, k)[1] for k in CLASSES] for s in STATES])
    return np.array([number[f] for f in functions], np.uint8), np.array(known, np.uint8), after, starts


@functools.cache
def _kinds() -> np.ndarray:
    """Class of every code point by itself."""
    groups = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((groups.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    kinds[WHITE] = INNER
    return kinds


def _states(functions: np.ndarray) -> np.ndarray:
    """State after each character, from the functions of all characters."""
    _, results, after, _ = _tables()
    count, flat = len(after), after.ravel()
    rows = -(-len(functions) // BLOCK)
    padded = np.zeros(rows * BLOCK, np.uint8)
    padded[: len(functions)] = functions
    scan = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)
    for i in range(1, BLOCK):
        scan[i] = flat[scan[i - 1].astype(np.uint16) * count + scan[i]]
    entry = np.full(rows, END, np.uint8)
    if rows > 1:
        entry[1:] = _states(scan[-1])[:-1]
    return results.ravel()[scan.astype(np.uint16) * len(STATES) + entry].T.ravel()[: len(functions)]


def slice_starts(joined: str, gaps: np.ndarray) -> np.ndarray:
    """Where slices start in texts joined with one character, at ``gaps``,
    after each; every gap is a slice of its own."""
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[points]
    kinds[gaps] = GAP
    following = np.append(kinds[1:], GAP)
    before_visible = (kinds == INNER) & (following != INNER) & (following != GAP)
    kinds[before_visible] = np.where(points[before_visible] == 0x20, BLANK, LAST)
    marks = np.flatnonzero((points == 0x27) & (kinds == OTHER))
    ahead = lambda n: np.where(kinds[np.minimum(marks + n, len(points) - 1)] == LETTER, points[np.minimum(marks + n, len(points) - 1)], 0)
    one, two = ahead(1), ahead(2)
    kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[marks[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG
    functions, _, _, starts = _tables()
    states = _states(functions[kinds])
    return np.flatnonzero(starts[np.append(np.uint8(END), states[:-1]), kinds])


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(x) for x in self.tokens], np.int64)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.cache: dict[str, bytes] = {}
        self.cached = 0

    @classmethod
    def read(cls, lines: Iterable[bytes]) -> ByteBpe:
        """From lines of a base64 token and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair merges to, or ``size`` where there is none."""
        if not len(self.keys):
            return np.full(left.shape, self.size)
        wanted = left * self.size + right
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[found] == wanted) & (left >= 0) & (right >= 0), self.merged[found], self.size)

    def _merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of similar length; each step merges every piece's
        first pair of lowest rank."""
        width = max(map(len, pieces))
        data = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in pieces), np.uint8).reshape(-1, width)
        ids = self.bytes[data]
        ids[np.arange(width) >= np.array([len(x) for x in pieces])[:, None]] = -1
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        ranks = self._rank(ids[:, :-1], ids[:, 1:]) if width > 1 else np.empty((len(pieces), 0), np.int64)
        while len(rows):
            best = ranks.min(axis=1, initial=self.size)
            over = best == self.size
            for row, left in zip(rows[over].tolist(), ids[over].astype(np.int32), strict=True):
                out[row] = left[left >= 0].tobytes()
            rows, ids, ranks, best = rows[~over], ids[~over], ranks[~over], best[~over]
            if not len(rows):
                break
            line, at, width = np.arange(len(rows)), ranks.argmin(axis=1), ids.shape[1]
            ids[line, at] = best
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            for side in (at - 1, at):
                fits = (side >= 0) & (side < width - 2)
                ranks[line[fits], side[fits]] = self._rank(ids[line[fits], side[fits]], ids[line[fits], side[fits] + 1])
        return out

    def _merge_wide(self, piece: bytes) -> bytes:
        """Ids of one long piece: a heap of pairs over a linked list."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        following, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lambda i: self.pairs.get(ids[i] * self.size + ids[following[i]]) if following[i] < len(ids) else None
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (rank := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = following[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j], following[i] = rank, -1, following[j]
            if following[j] < len(ids):
                before[following[j]] = i
            for k in (before[i], i):
                if k >= 0 and (new := pair(k)) is not None:
                    heapq.heappush(heap, (new, k, ids[k], ids[following[k]]))
        return np.array([x for x in ids if x >= 0], np.int32).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        rest = []
        self.cached += 50 * len(pieces) + sum(map(len, pieces))
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            if (rank := self.ranks.get(data)) is not None:
                self.cache[piece] = np.int32(rank).tobytes()
            elif len(data) > WIDE:
                self.cache[piece] = self._merge_wide(data)
            else:
                rest.append((len(data), piece, data))
        rest.sort(key=lambda x: x[0])
        for start in range(0, len(rest), 4096):
            part = rest[start : start + 4096]
            self.cache.update(zip([x[1] for x in part], self._merge_together([x[2] for x in part]), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        joined = "\n".join(texts) + "\n"
        gaps = np.cumsum([len(x) + 1 for x in texts]) - 1
        starts = slice_starts(joined, gaps)
        bounds = [*starts.tolist(), len(joined)]
        pieces = list(map(joined.__getitem__, map(slice, bounds[:-1], bounds[1:])))
        if self.cached > CACHE:
            self.cache.clear()
            self.cached = 0
        self._learn(set(pieces).difference(self.cache))
        out, start = [], 0
        for gap in np.searchsorted(starts, gaps).tolist():
            out.append(np.frombuffer(b"".join(map(self.cache.__getitem__, pieces[start:gap])), np.int32))
            start = gap + 1
        return out

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset at which each token ends in the text."""
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(1)
def shared_encoder(content: bytes) -> ByteBpe:
    """The encoder of a vocabulary file, read once in each worker."""
    return ByteBpe.read(content.splitlines())


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text of ``docs (doc_id, text)`` and decode it again.

    Returns ``doc_id``, ``token_ids``, ``token_ends`` (byte offset in the text's
    UTF-8 at which each token ends) and ``decoded`` (the text's bytes, rebuilt
    from the ids). A null text counts as empty and has no tokens. Every row
    gives one row, repeated ones too; other columns are ignored.
    """
    vocabulary = broadcast_file(docs.sparkSession, ranks_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value)
        for batch in text_slices(batches, "text"):
            found = encoder.encode([x or "" for x in batch.column("text").to_pylist()])
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = lambda parts, kind, offsets=offsets: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts), kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists(found, pa.int32()), lists([encoder.ends(x) for x in found], pa.int64()), pa.array([encoder.decode(x) for x in found], pa.binary())],
                ["doc_id", "token_ids", "token_ends", "decoded"],
            )

    schema = "doc_id long, token_ids array<int>, token_ends array<long>, decoded binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
