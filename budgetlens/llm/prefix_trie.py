"""Which beginnings conversations share: a trie of their turns, with totals of every subtree.

The trie is laid out by the van Emde Boas recursion: sequences are cut at half their depth,
the part above the cut names the forest that the parts below it belong to, and both halves
are cut again.  All cuts of a level lie at fixed depths, so the levels need not wait for one
another: upper halves pass their names down to every turn below them at once, and later the
totals of lower halves are grafted on every turn above them.  A turn meets one value per
level, the logarithm of its conversation's length, and no task ever holds a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.operators.ordering import ranked_within
from budgetlens.session import cut_lineage

NAME = ["high", "low"]  # 128 bits that name a sequence of turns
PARENT = ["above_high", "above_low"]
IDS_AT_ONCE = 8192  # conversation ids that are joined into one text


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, n, key, words``: every turn with its place (from 1), a digest and its number of words.

    Turns are ordered by ``turn``, null first, then by their digests.  Null roles and texts are empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("key"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), F.col("turn").cast("long"))
    # Written first, since placing the ranges reads the turns twice.
    turns = cut_lineage(turns, "digests").select("conv_id", "key", "words", F.struct("turn", "key").alias("order"))
    return cut_lineage(ranked_within(turns, "conv_id", "order", "n", kind="long").drop("order"), "turns")


def rebuilt(turns: DataFrame, group: int = 20, heads: int = 4) -> DataFrame:
    """Turns of conversations that begin like the first of their group of ``group`` ids.

    A conversation takes fewer than ``heads`` turns, by a hash of its id, from the group's first
    id instead of its own.  Returns ``conv_id, depth, last, key, words``; depth 0 is the root that
    all conversations share, and ``last`` is the depth of the conversation's last turn.
    """
    convs = turns.groupBy("conv_id").agg(F.max("n").alias("own")).withColumns({
        "base": F.col("conv_id") - F.pmod("conv_id", F.lit(group)),
        "cut": F.crc32(F.col("conv_id").cast("string").cast("binary")) % heads})
    bases = convs.where("conv_id = base").select("base", F.col("own").alias("there"))
    convs = convs.join(bases, "base", "left").withColumn("taken", F.least("cut", F.coalesce("there", F.lit(0))))
    convs = convs.withColumn("last", F.col("taken") + F.greatest(F.col("own") - F.col("cut"), F.lit(0)))
    first = turns.where((F.col("n") < heads) & (F.pmod("conv_id", F.lit(group)) == 0)).withColumnRenamed("conv_id", "base")
    columns = ["conv_id", "depth", "last", "key", "words"]
    return (convs.select("conv_id", F.lit(0).cast("long").alias("depth"), "last", F.lit("").alias("key"), F.lit(0).cast("long").alias("words"))
            .union(convs.join(first, "base").where("n <= cut").withColumn("depth", F.col("n")).select(columns))
            .union(convs.join(turns, "conv_id").where("n > cut").withColumn("depth", F.expr("n - cut + taken")).select(columns)))


def levels(below: bool) -> Column:
    """The levels of the recursion at which a turn lies below the cut, or above one with turns below it."""
    half = "shiftright(depth, level) % 2 = 1" if below else (
        "shiftright(depth, level) % 2 = 0 AND shiftleft(shiftright(depth, level) + 1, level) <= last")
    return F.expr(f"filter(sequence(0, length(bin(last)) - 1), level -> {half})")


def part(step: int = 0) -> Column:
    """The stretch of turns that a turn lies in at a level, or the one ``step`` further."""
    return (F.expr("shiftright(depth, level)") + step).alias("part")


def named(turns: DataFrame) -> DataFrame:
    """Add the name of the sequence up to each turn (``NAME``) and up to the one before it (``PARENT``)."""
    own = [F.xxhash64(F.lit(seed), "depth", "key").alias(name) for seed, name in enumerate(NAME)]
    turns = turns.select("conv_id", "depth", "last", "words", *own)
    upper = (turns.select("*", F.explode(levels(below=False)).alias("level")).groupBy("conv_id", "level", part())
             .agg(*[F.bit_xor(name).alias(above) for name, above in zip(NAME, PARENT)]))
    lower = turns.select("*", F.explode_outer(levels(below=True)).alias("level")).withColumn("part", part(-1))
    above = [F.coalesce(F.bit_xor(name), F.lit(0)).alias(name) for name in PARENT]
    joined = lower.join(upper, ["conv_id", "level", "part"], "left").groupBy("conv_id", "depth", "last", "words", *NAME).agg(*above)
    return joined.withColumns({name: F.col(name).bitwiseXOR(F.col(above)) for name, above in zip(NAME, PARENT)})


def ends(paths: DataFrame) -> DataFrame:
    """``NAME, ends_sha256``: a digest of the ids, in order, of the conversations that end at a node.

    Ids are joined in bounded runs, and the runs of a node are digested as they stream by.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch.column(c).to_pylist() for c in (*NAME, "ids"))):
                if (high, low) == node:
                    found.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, found.hexdigest()))
                node, found = (high, low), hashlib.sha256(ids.encode())
            yield batch_of(done)
        yield batch_of([(*node, found.hexdigest())] if node else [])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                          names=[*NAME, "ends_sha256"])

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    run = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("run")
    return (paths.where("depth = last").groupBy(*NAME, run).agg(ids.alias("ids"))
            .repartition(*NAME).sortWithinPartitions(*NAME, "run").mapInArrow(digest, "high long, low long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the rebuilt ``conversations (conv_id, turn, role, text)``.

    ``conv_id`` is the smallest id that begins so, ``depth`` the number of turns, ``parent_conv_id``
    the id of the beginning one turn shorter (null for the root), ``n_convs`` counts the
    conversations, ``n_children`` the beginnings one turn longer.  Over the whole subtree,
    ``n_leaves`` counts those that go no further and ``saved_tokens`` the words that need no
    second reading if each turn is read once.  ``ends_sha256`` digests the ids that end there.

    Repeated rows are turns of their own.  Rows without ``conv_id`` are left out, an empty table
    gives no rows, and other columns are not read.
    """
    turns = numbered_turns(conversations.where("conv_id is not null"))
    paths = cut_lineage(named(rebuilt(turns)), "paths")
    nodes = cut_lineage(paths.groupBy(*NAME).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("depth").alias("depth"),
        F.any_value("words").alias("words"), F.min(F.struct("conv_id", "last"))["last"].alias("last"),
        *[F.any_value(name).alias(name) for name in PARENT]), "nodes")
    parents = nodes.select(*[F.col(name).alias(above) for name, above in zip(NAME, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children"))
    children = children.select(*[F.col(above).alias(name) for name, above in zip(NAME, PARENT)], "n_children")
    nodes = nodes.join(children, NAME, "left").fillna(0, ["n_children"]).withColumns({
        "leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")})
    # A node's own values lie on the path of its smallest conversation, so no subtree counts them twice.
    lower = (nodes.select("*", F.explode(levels(below=True)).alias("level")).groupBy("conv_id", "level", part())
             .agg(F.sum("leaf").alias("leaves_below"), F.sum("saved").alias("saved_below")))
    upper = paths.select("*", F.explode(levels(below=False)).alias("level")).withColumn("part", part(1))
    grafted = upper.join(lower, ["conv_id", "level", "part"]).groupBy(*NAME).agg(
        F.sum("leaves_below").alias("leaves_below"), F.sum("saved_below").alias("saved_below"))
    total = lambda own, below: F.col(own) + F.coalesce(below, F.lit(0))
    return (nodes.join(grafted, NAME, "left").join(ends(paths), NAME, "left").join(parents, PARENT, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        total("leaf", "leaves_below").alias("n_leaves"), total("saved", "saved_below").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
