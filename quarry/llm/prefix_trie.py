"""The trie of conversation prefixes, with totals of every subtree by parallel tree contraction.

A node is a distinct sequence of first turns; conversations that start with it are
its members. Nodes are found by hashing each turn with its place and combining the
hashes along the conversation, so texts are never shuffled.

Totals of subtrees come from contracting the tree in rounds of joins. Each round first
rakes: leaves are finished and add their totals to their parents. Then it compresses: nodes
with a single child are taken out of their chain, and the child is linked to the node above
with what it has to pass on. Neighbours are never taken out together: a node goes
if its depth has fewer factors of two than both neighbours' depths, which halves a chain
of any length per round. Afterwards the taken-out nodes are put back, last round
first, and get their totals from the child they had. The rounds grow with the
logarithm of the tree's size, not with its depth.

Turns are ordered by number, null first, equal numbers by a hash of role and text. A null
role or text is empty, rows without a conv_id are left out, repeated rows are turns of
their own, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids joined to one text at a time.
_CHUNK = 4096
#: A node with more than this share of all nodes as children is joined by broadcast; there are fewer than its inverse.
_HOT_SHARE = 0.001
_NODE, _UP = ["conv_id", "depth"], ["up_conv_id", "up_depth"]


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn with the key of its node (a, b), the key of the node above, and whether the conversation ends there."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("b"), role, text).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = said.withColumns({"depth": F.row_number().over(order), "ends": F.lead("x").over(order).isNull()})
    placed = placed.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("depth", "y")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    return keyed.select("conv_id", "depth", "a", "b", F.expr("a ^ x").alias("up_a"), F.expr("b ^ y").alias("up_b"), "words", "ends")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key from its pieces of text, which arrive in order."""
    key, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([digest.hexdigest()])], ["a", "b", "ends_sha256"])

    for batch in batches:
        for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) == key:
                digest.update(b",")
            else:
                if key:
                    yield row()
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
    if key:
        yield row()


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each key.

    Ids are joined in pieces first, so a key where very many end is hashed from few rows.
    """
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("a", "b", F.floor(F.col("conv_id") / _CHUNK).alias("piece")).agg(joined.alias("ids"))
    ordered = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    return ordered.mapInArrow(_hash_ids, "a bigint, b bigint, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Name every node's parent by conv_id and depth and count its children, and those of them with several members.

    Children of a node that has very many are joined by broadcast, so they don't meet in one task.
    """
    below = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") > 1).alias("n_shared"))
    counted = materialize(nodes.join(below, ["a", "b"], "left").fillna(0, ["n_children", "n_shared"]), "trie_nodes")
    names = counted.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("up_conv_id"), "n_children")
    hot = F.broadcast(names.where(F.col("n_children") > counted.count() * _HOT_SHARE).drop("n_children"))
    lower, up = counted.where("depth > 0"), ["up_a", "up_b"]
    named = lower.join(hot, up).unionByName(lower.join(hot, up, "left_anti").join(names.drop("n_children"), up))
    root = counted.where("depth = 0").withColumn("up_conv_id", F.lit(None).cast("bigint"))
    return named.unionByName(root).drop("up_a", "up_b")


def _steadiness(depth: str) -> Column:
    """Orders the nodes of a path: by the factors of two in their depth, then by depth."""
    return F.struct(F.expr(f"{depth} & -{depth}"), F.col(depth))


def _contract(alive: DataFrame, values: list[str]) -> DataFrame:
    """One round: leaves are gone, their totals added to their parents, and chains are shortened.

    Nodes taken out of a chain stay in the result for the caller to put aside: ``child_conv_id``
    and ``child_depth`` name the child each had, and their values include what that child's link held.
    """
    stays = F.col("kids") > 0
    below = alive.groupBy(*[F.col(u).alias(n) for n, u in zip(_NODE, _UP)]).agg(
        F.count_if(stays).alias("left"), F.min(F.when(stays, F.struct(*_NODE, *[f"link_{v}" for v in values]))).alias("child"),
        *[F.sum(F.when(~stays, F.col(v) + F.col(f"link_{v}")).otherwise(0)).alias(f"gain_{v}") for v in values])
    own = _steadiness("depth")
    goes = ((F.col("left") == 1) & (F.col("depth") > 0) & ((F.col("up_depth") == 0) | (own < _steadiness("up_depth")))
            & (own < _steadiness("child.depth")))
    raked = alive.where(stays).join(below, _NODE).select(
        *_NODE, *_UP, F.col("left").alias("kids"), *[(F.col(v) + F.col(f"gain_{v}")).alias(v) for v in values],
        *[f"link_{v}" for v in values], F.when(goes, F.col("child")).alias("child"))
    relinked = raked.where("child IS NOT NULL").select(
        *[F.col(f"child.{n}").alias(n) for n in _NODE], *[F.col(u).alias(f"new_{u}") for u in _UP],
        *[(F.col(v) + F.col(f"link_{v}")).alias(f"more_{v}") for v in values])
    moved = raked.join(relinked, _NODE, "left")
    more = lambda v: F.coalesce(f"more_{v}", F.lit(0))
    return moved.select(
        *_NODE, *[F.coalesce(f"new_{u}", u).alias(u) for u in _UP], "kids",
        *[(F.col(v) + F.coalesce(f"child.link_{v}", F.lit(0))).alias(v) for v in values],
        *[(F.col(f"link_{v}") + more(v)).alias(f"link_{v}") for v in values], *[F.col(f"child.{n}").alias(f"child_{n}") for n in _NODE])


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over every node's subtree, itself included.

    ``tree`` has conv_id and depth (together a node's name), up_conv_id (its parent's;
    null for the root), kids (its number of children) and the values. Depths grow by one per level.
    """
    up_depth = F.when(F.col("up_conv_id").isNotNull(), F.col("depth") - 1).alias("up_depth")
    alive = tree.select(*_NODE, "up_conv_id", up_depth, "kids", *values, *[F.lit(0).cast("bigint").alias(f"link_{v}") for v in values])
    finished, taken_out, left = [], [], not alive.isEmpty()
    while left:
        finished.append(alive.where("kids = 0").select(*_NODE, *values))
        state = materialize(_contract(alive, values), "contracted")
        out, rows = state.agg(F.count("child_depth"), F.count(F.lit(1))).first()
        if out:
            taken_out.append(state.where("child_depth IS NOT NULL"))
        alive, left = state.where("child_depth IS NULL").drop("child_conv_id", "child_depth"), rows > out
    totals = finished[0] if finished else tree.select(*_NODE, *values)
    for more in finished[1:]:
        totals = totals.union(more)
    for nodes in reversed(taken_out):
        child = totals.select(F.col("conv_id").alias("child_conv_id"), F.col("depth").alias("child_depth"), *[F.col(v).alias(f"below_{v}") for v in values])
        back = nodes.join(child, ["child_conv_id", "child_depth"])
        totals = totals.union(materialize(back.select(*_NODE, *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]), "expanded"))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over conv_id, turn, role and text; the root is the empty sequence.

    conv_id is the node's smallest member; with depth it names the node. ``conversations``
    may list conv_ids that have no turn; these are members of the root only. Columns: parent_conv_id, n_convs
    (members), n_children, n_leaves (childless nodes in the subtree), saved_tokens (words
    of last turns in the subtree, counted for every member but one) and ends_sha256 (over the ids of
    members that end there).
    """
    steps = materialize(_steps(turns), "trie_steps")
    ids = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("bigint")))
    ids = materialize(ids.where("conv_id IS NOT NULL").distinct(), "trie_members")
    zero = F.lit(0).cast("bigint")
    found = steps.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
                                        F.max("words").alias("words"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), "conv_id", F.lit(0).alias("depth"), "n_convs", zero.alias("words"), zero.alias("up_a"), zero.alias("up_b"))
    nodes = materialize(_with_parents(found.union(root)), "trie")
    # What only one conversation holds is a single chain: one leaf and nothing saved, so it is raked at once.
    tree = nodes.where("n_convs > 1 OR depth = 0").select(
        *_NODE, "up_conv_id", F.col("n_shared").alias("kids"), F.expr("(n_convs - 1) * words").alias("saved_tokens"),
        F.expr("n_children - n_shared + if(n_children = 0, 1L, 0L)").alias("n_leaves"))
    turnless = ids.join(steps.select("conv_id").distinct(), "conv_id", "left_anti").select(zero.alias("a"), zero.alias("b"), "conv_id")
    ends = _end_digests(steps.where("ends").select("a", "b", "conv_id").union(turnless))
    out = nodes.join(subtree_totals(tree, ["saved_tokens", "n_leaves"]), _NODE, "left").join(ends, ["a", "b"], "left")
    return out.select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), F.col("up_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
