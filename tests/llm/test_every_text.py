"""Secrets and quality measures of every text, against their definitions."""

import os
import random
import re
import time

from releasegate.llm import secret_scan, token_quality

RANKS = "byte_bpe_multi_50k.tiktoken"
DOCS = "doc_id long, text string, spans string, kept string"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\v\f\r"


def _table(spark, texts):
    return spark.createDataFrame([(i, text, "x", "x") for i, text in enumerate(texts)], DOCS)


def _runs(text: str, allowed: str, least: int, start: str = "") -> list[tuple[int, int]]:
    """Maximal runs of allowed characters after ``start``, from left to right."""
    found, at = [], 0
    while (at := text.find(start, at)) >= 0 and at < len(text):
        end = at + len(start)
        while end < len(text) and text[end] in allowed:
            end += 1
        if end - at >= least and end > at + len(start):
            found.append((at, end))
        at = max(end, at + 1)
    return found


def _assignments(text: str) -> list[tuple[int, int]]:
    """Assigned values, read character by character."""
    found, at = [], 0
    while at < len(text):
        end = None
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if "".join(c.lower() if c.isascii() else c for c in text[at : at + len(name)]) != name:
                continue
            place = at + len(name)
            place += text[place : place + 1] in ('"', "'") and bool(text[place : place + 1])
            while text[place : place + 1] == " ":
                place += 1
            if text[place : place + 1] not in (":", "="):
                continue
            place += 1
            while text[place : place + 1] == " ":
                place += 1
            place += text[place : place + 1] in ('"', "'") and bool(text[place : place + 1])
            value = place
            while value < len(text) and text[value] in LETTERS + LETTERS.upper() + "0123456789+/_.=-":
                value += 1
            if value > place:
                end = value
                if value - place >= 8:
                    found.append((at, value))
                break
        at = end or at + 1
    return found


def test_secrets_of_known_shapes_equal_their_definition(spark):
    # Made-up credentials in random surroundings.
    rng = random.Random(4)
    parts = ["password", "PassWD", "secret", "token", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH0123", "0123456789abcdef", "hunter2", "é", "\n", "-", "."]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(5, 40))) for _ in range(400))]
    rows = _table(spark, texts)
    for row in secret_scan.find_secrets(rows.union(rows.limit(50))).collect():
        text = texts[row.doc_id] or ""
        spans = [(a, 0, f"assign:{a}:{b}") for a, b in _assignments(text)]
        spans += [(a, 1, f"access:{a}:{b}") for a, b in _runs(text, LETTERS.upper() + "0123456789", 16, "AKIA") if b - a > 4]
        spans += [(a, 2, f"hex:{a}:{b}") for a, b in _runs(text, "0123456789abcdef", 32)]
        assert row.base_spans == ",".join(x for *_, x in sorted(spans)), text
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(kind == k for _, kind, _ in spans) for k in range(3))


def test_quality_measures_equal_their_definition(spark):
    rng = random.Random(6)
    words = ["a", "be", "see#", "é中", "<b>", "x*y", "word", "\x1c", " "]
    texts = [None, "", " \n", *("".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", "\n\n"]) for _ in range(rng.choice([3, 49, 50, 51, 200]))) for _ in range(80))]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (49, 50)]
    rows = _table(spark, texts)
    found = token_quality.text_quality(rows.union(rows), os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        copies = sum(line in lines[:i] for i, line in enumerate(lines))
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        expected = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), copies, len(repeated), failed)
        assert tuple(row)[1:7] == expected
        assert not (failed and row.kept)


def test_no_text_takes_long(spark):
    texts = ["-".join(["1234"] * 1000) + "-1234567890", "a1-" * 100_000 + "?", " " * 1_000_000, "\n" * 1_000_000, "x" * 1_000_000, "!" * 1_000_000]
    begun = time.monotonic()
    assert {row.spans for row in secret_scan.find_secrets(_table(spark, texts)).collect()} == {""}
    assert not any(row.kept for row in token_quality.text_quality(_table(spark, texts), os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).collect())
    assert time.monotonic() - begun < 120
