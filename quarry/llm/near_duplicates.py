"""Near-duplicate documents: an exact Jaccard join on word n-grams with signature trees.

Two texts are linked when their sets of distinct n-grams overlap enough. The
join finds every link's component in four steps, each on what the one before left:

1. A set is out if too many of its n-grams occur in no other set: what is left can't reach
   the threshold. Half of all n-grams are counted for this, which is enough for most texts.
2. N-grams of the remaining sets are ordered from rare to frequent. Sets that are similar
   enough share one of their first few, so sets that share such an n-gram fall into one block.
3. In each block, a signature tree compares the sets. Nodes carry the bits that
   any and that all of their sets have, and their range of sizes. Two nodes are
   visited together only if their largest possible overlap reaches the threshold.
4. Overlaps below the node pairs that are left are exact: products of a matrix that says which set
   has which n-grams, in which n-grams of the same sets count as one column. A block of more than
   ``CHUNK`` sets is cut by size, and each pair of cuts that may hold links is a task of its own.

Texts with equal sets count as one until the end, so copies cost a row each.
A-Z count as a-z. Texts with fewer words than an n-gram have their whole word
sequence as their only one. Null texts and texts without words have an empty set
and are linked with nothing. Repeated rows are copies; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import textbatch as tb
from quarry.llm.bitmap import broadcast_bitmap, contains
from quarry.llm.components import components, stars
from quarry.session import materialize, read_table

#: Largest number of sets that one task compares with as many others.
CHUNK = 4096
#: N-grams that one task counts.
COUNTED = 1 << 23
_FANOUT = 16
_SIGNATURE_WORDS = 32  # 2,048 bits
_COLUMNS = 1024  # matrix columns multiplied at a time
_DEALT = "part int, grams binary, nodes binary, counts binary"
_OWN = "part int, nodes binary, counts binary"


def _sets(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, one text after the other, and each text's first one."""
    words = tb.words(*tb.buffers(batch.column("text")), lower=True)
    rows, counts = words.rows(), words.counts()
    places = np.flatnonzero(tb.within(rows, n))
    grams, owners = tb.window_hashes(words.hashes, n)[places], rows[places]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        wholes = [tb.window_hashes(words.hashes[words.first[r]: words.first[r + 1]], int(counts[r])) for r in short]
        grams = np.concatenate([grams, np.concatenate(wholes) + counts[short].astype(np.uint64)])
        owners = np.concatenate([owners, short.astype(np.int32)])
    grams = tb.mix(grams)
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    grams, owners = grams[new], owners[new]
    return grams, np.searchsorted(owners, np.arange(batch.num_rows + 1))


def _fingerprints(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tb.mix(grams ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
    return tb.mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _describe(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.slices(batches):
            grams, first = _sets(batch, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(first)), pa.array(_fingerprints(grams, first).view(np.int64))],
                ["doc_id", "text_hash", "n_shingles", "node"])
    return run


def _deal_grams(n: int, parts: int):
    """Half of the n-grams of each set, dealt by hash: per part, 32 bits of each, and how many each node has there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.slices(batches):
            grams, first = _sets(batch, n)
            nodes = _fingerprints(grams, first)
            once = np.zeros(len(nodes), dtype=bool)
            once[np.unique(nodes, return_index=True)[1]] = True
            owner = np.repeat(np.arange(len(nodes)), np.diff(first))
            taken = once[owner] & (grams < np.uint64(2**63))
            grams, owner = grams[taken], owner[taken]
            part = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(31)).astype(np.int32)
            order = np.argsort(part, kind="stable")  # keeps each node's n-grams together
            grams, owner, cuts = grams[order].astype(np.uint32), owner[order], np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    own = owner[a:b]
                    starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                    counts = np.diff(np.append(starts, b - a)).astype(np.uint32)
                    rows.append((p, grams[a:b].tobytes(), nodes[own[starts]].tobytes(), counts.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 3])],
                                                 [f.split()[0] for f in _DEALT.split(", ")])
    return run


def _count_own(parts: int):
    """How many of a part's n-grams occur in one set only, per set; the sets are dealt to parts again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, nodes = [], []
        for batch in batches:
            for _, g, node, count in zip(*(c.to_pylist() for c in batch.columns)):
                grams.append(np.frombuffer(g, np.uint32))
                nodes.append(np.repeat(np.frombuffer(node, np.int64), np.frombuffer(count, np.uint32)))
        if not grams:
            return
        grams, nodes = np.concatenate(grams), np.concatenate(nodes)
        order = np.argsort(grams, kind="stable")
        grams, nodes = grams[order], nodes[order]
        starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        low = np.minimum.reduceat(nodes, starts)
        found, own = np.unique(low[low == np.maximum.reduceat(nodes, starts)], return_counts=True)
        part = found % parts
        rows = [(p, found[part == p].tobytes(), own[part == p].tobytes()) for p in np.unique(part).tolist()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.binary(), pa.binary()])],
                                             [f.split()[0] for f in _OWN.split(", ")])
    return run


def _sum_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        nodes += [np.frombuffer(v, np.int64) for v in batch.column("nodes").to_pylist()]
        counts += [np.frombuffer(v, np.int64) for v in batch.column("counts").to_pylist()]
    nodes, counts = np.concatenate(nodes), np.concatenate(counts)
    found, at = np.unique(nodes, return_inverse=True)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(at, counts, len(found)).astype(np.int64))], ["node", "own"])


def _fetch_sets(n: int, wanted):
    """The sets of wanted documents (and by chance of a few others)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.slices(batches):
            batch = batch.filter(pa.array(contains(wanted.value, batch.column("id_hash").to_numpy().view(np.uint64))))
            if batch.num_rows:
                grams, first = _sets(batch, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(_fingerprints(grams, first).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(grams.view(np.int64)))], ["doc_id", "node", "grams"])
    return run


def _related_sets(docs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """node, n_shingles and grams of the sets that have enough n-grams in common with others."""
    total = texts.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / 2 / COUNTED))
    own = (docs.select("text").mapInArrow(_deal_grams(n, parts), _DEALT).repartitionById(parts, "part")
           .mapInArrow(_count_own(parts), _OWN).repartitionById(parts, "part").mapInArrow(_sum_own, "node bigint, own bigint"))
    left = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    related = materialize(texts.join(own, "node", "left").where(100 * left >= percent * F.col("n_shingles")).select(*texts.columns), "related")
    wanted = broadcast_bitmap(related.select(F.xxhash64("doc_id").alias("id_hash")), "id_hash", bits=26)
    sets = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_hash")).mapInArrow(
        _fetch_sets(n, wanted), "doc_id bigint, node bigint, grams array<bigint>")
    return materialize(sets.join(related, ["doc_id", "node"]).dropDuplicates(["node"]).select("node", "n_shingles", "grams"), "sets")


def _rare_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share one of their rarest n-grams; sets similar enough are connected by them.

    A set with n n-grams has to share its first n - ceil(n * percent / 100) + 1, those of no other set
    included, with any set that reaches the threshold.
    """
    grams = sets.select("node", "n_shingles", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low")).where("n > 1")
    whole = Window.partitionBy("node")
    needed = F.ceil(F.col("n_shingles") * percent / 100)
    ranked = grams.join(shared, "gram").select(
        "node", "low", "n_shingles", F.row_number().over(whole.orderBy("n", "gram")).alias("place"), F.count(F.lit(1)).over(whole).alias("held"))
    return ranked.where(F.col("place") <= F.col("held") - needed + 1).select(F.col("node").alias("a"), F.col("low").alias("b"))


class SignatureTree:
    """Sets ordered by size; level 0 has a node for each set, each level above one for ``_FANOUT`` nodes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        bits = np.zeros((len(sets), _SIGNATURE_WORDS), np.uint64)
        for i, s in enumerate(sets):
            slot = s & np.uint64(64 * _SIGNATURE_WORDS - 1)
            np.bitwise_or.at(bits[i], (slot >> np.uint64(6)).astype(np.int64), np.uint64(1) << (slot & np.uint64(63)))
        sizes = np.array([len(s) for s in sets])
        self.any_of, self.all_of, self.low, self.high = [bits], [bits], [sizes], [sizes]
        while len(self.low[-1]) > 1:
            at = np.arange(0, len(self.low[-1]), _FANOUT)
            self.any_of.append(np.bitwise_or.reduceat(self.any_of[-1], at))
            self.all_of.append(np.bitwise_and.reduceat(self.all_of[-1], at))
            self.low.append(np.minimum.reduceat(self.low[-1], at))
            self.high.append(np.maximum.reduceat(self.high[-1], at))


def _may_overlap(x: SignatureTree, i: np.ndarray, y: SignatureTree, j: np.ndarray, level: int, percent: int) -> np.ndarray:
    """Whether sets below nodes i and j can still reach the threshold."""
    low_x, high_x, low_y, high_y = x.low[level][i], x.high[level][i], y.low[level][j], y.high[level][j]
    only_x = np.bitwise_count(x.all_of[level][i] & ~y.any_of[level][j]).sum(axis=-1)
    only_y = np.bitwise_count(y.all_of[level][j] & ~x.any_of[level][i]).sum(axis=-1)
    return ((100 * high_x >= percent * low_y) & (100 * high_y >= percent * low_x)
            & (100 * only_x <= (100 - percent) * high_x) & (100 * only_y <= (100 - percent) * high_y))


def overlaps(x: list[np.ndarray], y: list[np.ndarray], spans: list[tuple[int, int, int, int]]) -> np.ndarray:
    """How many n-grams sets of ``x`` and ``y`` share, within the spans (rows from, to, columns from, to); 0 elsewhere.

    N-grams that the same sets have are one column, weighted by their number.
    """
    sets = x if x is y else x + y
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.unique(np.concatenate(sets), return_inverse=True)[1]
    tags = tb.mix(np.arange(1, len(sets) + 1, dtype=np.uint64))
    order = np.argsort(grams, kind="stable")
    starts = np.searchsorted(grams[order], np.arange(grams.max() + 1))
    held_by = np.add.reduceat(tags[owner[order]], starts)
    first, column, weight = np.unique(held_by, return_index=True, return_inverse=True, return_counts=True)[1:]
    common = np.diff(np.append(starts, len(grams)))[first] > 1
    place = np.full(len(first), -1)
    place[common] = np.arange(common.sum())
    weight = weight[common].astype(np.float32 if len(grams) < 2**24 else np.float64)
    at = place[column[grams]]
    entries = np.unique(at[at >= 0] * len(sets) + owner[at >= 0])
    entries = np.stack([entries // len(sets), entries % len(sets)], axis=1)
    out = np.zeros((len(x), len(y)), weight.dtype)
    for at in range(0, len(weight), _COLUMNS):
        a, b = np.searchsorted(entries[:, 0], [at, at + _COLUMNS])
        has = np.zeros((len(sets), min(_COLUMNS, len(weight) - at)), weight.dtype)
        has[entries[a:b, 1], entries[a:b, 0] - at] = 1
        left, right = has[: len(x)] * weight[at: at + _COLUMNS], has[len(sets) - len(y):]
        for i, j, k, m in spans:
            out[i:j, k:m] += left[i:j] @ right[k:m].T
    return out


def _visit(x: SignatureTree, y: SignatureTree, percent: int) -> list[tuple[int, int, int, int]]:
    """Spans of sets below the node pairs that may hold links: for each lowest node of ``x``, its first to its last partner."""
    level = min(len(x.low), len(y.low)) - 1
    i, j = (v.ravel() for v in np.meshgrid(np.arange(len(x.low[level])), np.arange(len(y.low[level])), indexing="ij"))
    while True:
        fits = _may_overlap(x, i, y, j, level, percent) & ((j >= i) | (x is not y))
        i, j = i[fits], j[fits]
        if level <= 1:
            break
        level -= 1
        i, j = (np.concatenate(c) for c in zip(*[(_FANOUT * i + a, _FANOUT * j + b) for a in range(_FANOUT) for b in range(_FANOUT)]))
        inside = (i < len(x.low[level])) & (j < len(y.low[level]))
        i, j = i[inside], j[inside]
    width = _FANOUT ** level
    return [(int(a) * width, (int(a) + 1) * width, int(j[i == a].min()) * width, (int(j[i == a].max()) + 1) * width) for a in np.unique(i)]


def connect(x: SignatureTree, y: SignatureTree, percent: int) -> np.ndarray:
    """Links between sets of two trees (or within one) that connect all that are linked, as rows of two places."""
    same = x is y
    both = overlaps(x.sets, y.sets, _visit(x, y, percent))
    a, b = np.nonzero(100 * both >= percent * (x.low[0][:, None] + y.low[0][None, :] - both))
    return stars(np.stack([a, b if same else b + len(x.sets)], axis=1))


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_shingles", "ascending"), ("node", "ascending")]).combine_chunks()
        nodes, sides = table["node"].to_numpy(), table["side"].to_numpy()
        lists = table["grams"].combine_chunks()
        ends = np.cumsum(table["n_shingles"].to_numpy())[:-1]
        sets = np.split(lists.flatten().to_numpy().view(np.uint64), ends)
        first = np.flatnonzero(sides == 0)
        second = np.flatnonzero(sides == 1) if (sides == 1).any() else first
        x = SignatureTree([sets[i] for i in first])
        y = x if second is first else SignatureTree([sets[i] for i in second])
        links = np.concatenate([nodes[first], nodes[second]])[connect(x, y, percent)]
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return run


def _block_tasks(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of cuts of a block as tasks; a block of up to CHUNK sets is one cut.

    Larger blocks are cut into bands of set sizes, and these into equal parts.
    Linked sets lie in the same or in neighbouring bands, so only those meet.
    """
    band = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 0.001))
    parts = F.struct(band.alias("band"), F.ceil(F.count("node") / CHUNK).alias("parts"))
    bands = members.groupBy("block", band).agg(F.count("node").alias("n"), parts.alias("parts"))
    # No more bands than the logarithm of the largest size allows.
    blocks = bands.groupBy("block").agg((F.sum("n") > CHUNK).alias("large"), F.map_from_entries(F.collect_list("parts")).alias("parts"))
    known = members.join(blocks, "block").withColumn("band", F.when(F.col("large"), band).otherwise(0)).withColumn(
        "parts", F.when(F.col("large"), F.col("parts")).otherwise(F.create_map(F.lit(0).cast("bigint"), F.lit(1).cast("bigint"))))
    near = F.filter(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1), lambda b: F.map_contains_key("parts", b))
    cuts = F.flatten(F.transform(near, lambda b: F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("parts")[b] - 1), lambda part: F.shiftleft(b, 32) + part)))
    own = F.shiftleft("band", 32) + F.pmod(F.xxhash64("node"), F.col("parts")[F.col("band")])
    return known.select("*", own.alias("cut"), F.explode(cuts).alias("other")).select(
        "block", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"),
        (F.col("cut") > F.col("other")).cast("int").alias("side"), "node", "n_shingles")


def _linked(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and component (a number for all that links connect) of every row."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    described = materialize(docs.mapInArrow(_describe(n), "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint"), "shingle_sets")
    texts = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    sets = _related_sets(docs, texts, n, percent)
    blocks = components(_rare_links(sets, percent)).withColumnRenamed("component", "block")
    members = materialize(sets.select("node", "n_shingles").join(blocks, "node"), "blocks")
    tasks = _block_tasks(members, percent).join(sets.select("node", "grams"), "node")
    links = tasks.groupBy("block", "low", "high").applyInArrow(_compare(percent), "a bigint, b bigint")
    return described.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicate_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document."""
    found = _linked(docs, n, percent)
    smallest = found.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The row with the smallest doc_id of each component, as it was.

    Rows that share a doc_id but not their text are separate documents. Rows without a doc_id or without words stay.
    """
    found = _linked(docs.where("doc_id IS NOT NULL"), n, percent).where("n_shingles > 0")
    first = found.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    rows = docs.withColumn("__text_hash", F.xxhash64("text"))
    kept = rows.join(first, (rows["doc_id"] == first["doc_id"]) & (rows["__text_hash"] == first["text_hash"]), "left_semi")
    wordless = docs.where(F.col("doc_id").isNull() | ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return kept.dropDuplicates(["doc_id", "__text_hash"]).select(*docs.columns).union(wordless)


def document_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word shingles."""
    return near_duplicate_components(read_table(spark, input_dir, "documents"), n=4, percent=85)
