"""Quality rules on words and on how a published vocabulary splits a text.

A vocabulary was fitted to ordinary prose, so prose needs few tokens and uses
many different ones. Text in capitals, strings of symbols, encoded data and
damaged encodings need more tokens a character, or fall back to single bytes;
templates and repetitions use few different tokens. Each script has bands of
its own for these three figures.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.llm.byte_bpe import ByteBpe, shared_encoder
from releasegate.llm.tables import broadcast_file, filtered, text_slices
from releasegate.llm.words import WordHashes, window_hashes

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A text of n tokens has at most log2(n) bits of token entropy. Short prose has
# four fifths of that or more, so no text has to reach more than this share.
SHARE_OF_BITS = 0.7


class Band(NamedTuple):
    """What a text of one script may have: characters a token, the share of
    tokens that are parts of characters, and bits of token entropy, of which short
    texts need fewer."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_bits: float


# Scripts by the range of their letters; a text belongs to that of most letters.
# Hebrew with vowel points splits like a script that the vocabulary lacks.
SCRIPTS = {
    "latin": "A-Za-zª-ɏḀ-ỿ", "cyrillic": "Ѐ-ԯ", "greek": "Ͱ-Ͽἀ-῿", "arabic": "؀-ۿݐ-ݿ", "pointed": "\u0591-\u05c7", "hebrew": "א-ת",
    "hangul": "가-힣", "kana": "ぁ-ヿ", "han": "ぁ-ヿ㐀-鿿", "thai": "\u0e01-\u0e4e", "devanagari": "\u0900-\u097f", "tamil": "\u0b80-\u0bff",
}
BANDS = {
    "latin": Band(2.0, 9.0, 0.1, 5.3), "cyrillic": Band(1.2, 8.0, 0.3, 5.0), "greek": Band(0.9, 7.0, 0.5, 4.5), "arabic": Band(0.9, 7.0, 0.5, 4.5),
    "hebrew": Band(1.45, 7.0, 0.4, 4.5), "hangul": Band(1.1, 7.0, 0.55, 4.5), "kana": Band(0.95, 7.0, 0.35, 4.5), "han": Band(0.7, 7.0, 0.58, 4.5),
    "thai": Band(0.95, 7.0, 0.4, 4.5), "devanagari": Band(0.7, 7.0, 0.61, 4.0), "tamil": Band(1.0, 7.0, 0.25, 4.0),
}
# Others are split into bytes, clean or not: only the entropy tells, and clean
# text has as little as 3.4 bits.
OTHER = Band(0.2, 9.0, 1.0, 3.0)
_LETTERS = {name: re.compile(f"[{letters}]+") for name, letters in SCRIPTS.items()}


class Quality(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    chars_per_token: float | None
    byte_share: float | None
    token_bits: float | None


def script(text: str) -> str | None:
    """Script of most letters, or None."""
    if text.isascii():
        return "latin"
    half = sum(map(str.isalpha, text)) / 2
    return next((name for name, letters in _LETTERS.items() if sum(map(len, letters.findall(text))) > half), None)


class Judge:
    """Measures texts against one vocabulary."""

    def __init__(self, encoder: ByteBpe):
        self.encoder = encoder
        self.partial = np.array(["�" in token.decode("utf-8", "replace") for token in encoder.tokens])
        self.words = WordHashes()

    def repeated(self, words: list[bytes]) -> int:
        """Words in windows of three that occur twice or more."""
        windows = window_hashes(self.words.of(words), 3)
        _, places, counts = np.unique(windows, return_inverse=True, return_counts=True)
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i : i + len(windows)] |= counts[places] > 1
        return int(covered.sum())

    def fertility(self, text: str, ids: np.ndarray) -> tuple[float, float, float]:
        """Characters a token, share of partial characters, entropy in bits."""
        counts = np.unique(ids, return_counts=True)[1] / len(ids)
        return len(text) / len(ids), float(self.partial[ids].mean()), float(-(counts * np.log2(counts)).sum())

    def judge_all(self, texts: list[str | None]) -> list[Quality]:
        whole = [text or "" for text in texts]
        return list(map(self.judge, whole, self.encoder.encode(whole)))

    def judge(self, text: str, ids: np.ndarray) -> Quality:
        """Quality of a text that has these tokens."""
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.strip(BLANKS)]
        repeated = self.repeated(words)
        failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
        chars, share, bits = self.fertility(text, ids) if text else (None, None, None)
        kept = False
        if not failed:
            band = BANDS.get(script(text), OTHER)
            least_bits = min(band.least_bits, SHARE_OF_BITS * math.log2(len(text) / chars))
            kept = band.least_chars <= chars <= band.most_chars and share <= band.most_bytes and bits >= least_bits
        return Quality(
            len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, failed, kept, chars, share, bits
        )


@functools.lru_cache(1)
def _judge(content: bytes) -> Judge:
    return Judge(shared_encoder(content))


def text_quality(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Measures and verdict for every whole text of ``docs (doc_id, text)``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in windows of three that occur again),
    ``base_failed`` (under 50 words, or over half of them repeated), ``kept``,
    and the vocabulary's figures, which are null for an empty text. A null text
    counts as empty and is not kept. Every row gives one row; other columns are
    ignored.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_path)
    schema = pa.schema(
        [("doc_id", pa.int64()), *[(x, pa.int64()) for x in Quality._fields[:5]], ("base_failed", pa.bool_()), ("kept", pa.bool_()), *[(x, pa.float64()) for x in Quality._fields[7:]]]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(ranks.value)
        for batch in text_slices(batches, "text"):
            found = zip(*judge.judge_all(batch.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(x, t.type) for x, t in zip(found, list(schema)[1:], strict=True)]], schema=schema)

    longs = ", ".join(f"{x} long" for x in ("doc_id", *Quality._fields[:5]))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"{longs}, base_failed boolean, kept boolean, chars_per_token double, byte_share double, token_bits double"
    )


def good_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all columns. Null and empty texts
    aren't kept; repeated rows are judged alike."""
    ranks = broadcast_file(docs.sparkSession, ranks_path)

    def decide():
        judge = _judge(ranks.value)
        return lambda texts: [found.kept for found in judge.judge_all(texts)]

    return filtered(docs, decide)
