"""Token counts of whole texts by a published tokenizer.

Only lengths leave the tokenizer. A text is split at safe boundaries: before a
blank between two visible characters a new token always starts, so the counts
of the slices add up to that of the text however long it is. Slices seen
before are counted from a cache; the others are encoded in batches of about
equally many bytes.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasegate.llm.tables import broadcast_file, text_slices

TOKEN_LIMIT = 512
BATCH_CHARS = 100_000
# Characters of slices whose counts are kept; a slice counts as 50 more.
CACHE = 20_000_000
BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


class TokenCounter:
    """Counts tokens as the tokenizer of a JSON description does by default,
    without adding special ones."""

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[str, int] = {}
        self.cached = 0

    def _learn(self, slices: list[str]) -> None:
        start, held = 0, 0
        self.cached += 50 * len(slices) + sum(map(len, slices))
        for i, text in enumerate(slices, 1):
            held += len(text)
            if held >= BATCH_CHARS or i == len(slices):
                found = self.tokenizer.encode_batch_fast(slices[start:i], add_special_tokens=False)
                self.cache.update(zip(slices[start:i], map(len, found), strict=True))
                start, held = i, 0

    def count(self, texts: list[str]) -> list[int]:
        parts = [BOUNDARY.split(x) for x in texts]
        if self.cached > CACHE:
            self.cache.clear()
            self.cached = 0
        self._learn(list(set().union(*parts).difference(self.cache)))
        return [sum(map(self.cache.__getitem__, x)) for x in parts]


@functools.lru_cache(1)
def _counter(content: bytes) -> TokenCounter:
    return TokenCounter(content.decode())


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of every whole text of ``docs (doc_id, text)``.

    A null text counts as empty. Every row gives one row, repeated ones too;
    other columns are ignored.
    """
    description = broadcast_file(docs.sparkSession, tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(description.value)
        for batch in text_slices(batches, "text"):
            counts = counter.count([x or "" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("n_bytes"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
