"""The whole corpus pipeline, and packing texts by tokens."""

import random
from collections import defaultdict

import corpus_pipeline
from releasegate.llm import byte_bpe, packing
from releasegate.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ce di fo gu ha ke li mo nu pra ste".split() for b in "la re ti no mu sh nd st".split()]


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def test_packed_texts_keep_every_character(spark):
    texts = [None, "", "short", "short", prose(1, 900), "x" * 3000, "日本語" * 500, *(prose(i, 40) for i in range(2, 40))]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(texts)] + [(2, "short", "en", "s2", 0)], DOCS)
    vocabulary = tokenizer_file(corpus_pipeline.VOCABULARY)
    rows = packing.pack_texts(docs, vocabulary, capacity=300, per_source=3).collect()
    encoder = byte_bpe.ByteBpe.read(open(vocabulary, "rb"))
    parts, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.n_tokens == len(encoder.encode([row.text])[0]) <= 300
        parts[row.doc_id].append((row.part, row.text))
        sequences[row.sequence_id].append(row)
    assert sorted(text for _, text in parts.pop(2)) == ["short", "short"]
    assert {i: "".join(text for _, text in sorted(p)) for i, p in parts.items()} == {i: t or "" for i, t in enumerate(texts) if i != 2}
    for pieces in sequences.values():
        pieces.sort(key=lambda row: row.slot)
        assert [row.offset for row in pieces] == [sum(row.n_tokens for row in pieces[:i]) for i in range(len(pieces))]
        filled = [row.text for row in pieces if row.text]
        assert sum(row.n_tokens for row in pieces) <= 300 and len(filled) == len(set(filled))


def test_pipeline_returns_usable_sequences(spark, scratch):
    # The credential is made up for this test.
    texts = {1: prose(1, 300), 2: prose(1, 300), 3: prose(3, 300) + " password=made0up1for2this3test", 4: None, 5: "too short", 6: prose(6, 20_000)}
    docs = spark.createDataFrame([(i, t, None if i == 3 else "en", "web", t and len(t)) for i, t in texts.items()], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    found = defaultdict(str)
    for row in sorted(rows, key=lambda row: row.part):
        assert row.lang == "en" and row.source == "web" and row.n_tokens <= packing.TOKENS and row.sequence_id is not None
        found[row.doc_id] += row.text
    assert found == {1: texts[1], 3: prose(3, 300) + " [SECRET]", 6: texts[6]}
