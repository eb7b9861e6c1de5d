"""Chat transcripts for training, without the partial logs of longer chats.

Chats are often logged again after every turn, so that most logged
conversations are a beginning of a longer one. Each turn gets a hash, and the
hashes up to a turn combine into that of the beginning it ends. A conversation
whose own hash is among the beginnings of longer ones is dropped by an
anti-join; of equal conversations the smallest conv_id stays. Everything is
built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns of one conversation that one task orders and joins at a time.
PART_TURNS = 1024
HEAD, SEPARATOR, TAIL = "<|im_start|>", "\n", "<|im_end|>\n"
MARKER = r"<\|(im_start|im_end)\|>"
HASHES = ("h1", "h2")


def _hash(seed: int) -> Column:
    """Hash of one turn; a null and an empty value differ."""
    return F.xxhash64(F.lit(seed), "turn", F.isnull("role"), "role", F.isnull("text"), "text")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of every conversation that begins no longer one."""
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(2**53)))
    # Combining by exclusive or, a turn logged twice would vanish: rows are
    # made distinct first. It also lets very long conversations be combined
    # in parts, before and after the shuffle.
    hashes = turns.where("conv_id is not null").select("conv_id", part.alias("part"), "turn", *[_hash(i).alias(x) for i, x in enumerate(HASHES)]).distinct()
    combined = lambda *over: [F.bit_xor(x).alias(x) for x in HASHES]
    by_turn = hashes.groupBy("conv_id", "part", "turn").agg(*combined())
    by_part = by_turn.groupBy("conv_id", "part").agg(*combined(), F.max("turn").alias("last"))

    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id")
    before = by_part.select(
        "conv_id",
        "part",
        F.max("last").over(later).alias("last"),
        *[F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in HASHES],
    )
    within = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = by_turn.join(before, ["conv_id", "part"]).select(
        "conv_id",
        F.coalesce(F.col("turn") == F.col("last"), F.isnull("last")).alias("whole"),
        *[F.bit_xor(x).over(within).bitwiseXOR(F.col(f"{x}_before")).alias(x) for x in HASHES],
    )
    beginnings = prefixes.where("not whole").select(*HASHES).distinct()
    wholes = prefixes.where("whole").groupBy(*HASHES).agg(F.min("conv_id").alias("conv_id"))
    return wholes.join(beginnings, list(HASHES), "left_anti").select("conv_id")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part``, ``n_turns`` and ``text``, the turns in order,
    each as ``<|im_start|>role``, its text and ``<|im_end|>``. A conversation is
    one row; only one that runs over more than ``PART_TURNS`` turn numbers
    continues in further parts. Repeated rows count once, and different rows of
    one turn follow each other by role and text. A null turn comes first; a
    null role or text renders as empty, and markers within them as ``<im_start>`` and
    ``<im_end>``. Rows without a conv_id belong to no
    conversation and are left out. Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    blank = F.lit("")
    # A marker within a turn would forge further turns: it loses its bars.
    plain = lambda column: F.regexp_replace(F.coalesce(column, blank), MARKER, "<$1>")
    rendered = F.concat(F.lit(HEAD), plain("role"), F.lit(SEPARATOR), plain("text"), F.lit(TAIL))
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0))
    items = F.sort_array(F.collect_list(F.struct("turn", "rendered")))
    return (
        turns.select("conv_id", part.alias("part"), "turn", rendered.alias("rendered"))
        .distinct()  # before other shuffles, so that no task gets all copies of a turn
        .join(maximal_conversations(turns), "conv_id", "left_semi")
        .groupBy("conv_id", "part")
        .agg(items.alias("items"))
        .select("conv_id", "part", F.size("items").cast("long").alias("n_turns"), F.array_join("items.rendered", "").alias("text"))
    )
