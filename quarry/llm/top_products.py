"""Exact top-k search by inner product, with one threshold for all score lists.

A vector's components are dealt to ``LISTS`` groups; each group gives every
candidate a partial score, and a score is the sum of its partial ones. Three phases
find each query's k best:

1. Every task takes the heads of its score lists, adds up the scores of what is in
   them and returns its k best. The k-th best of all tasks is a safe cutoff: k
   candidates are known to reach it.
2. With the cutoffs broadcast, every task collects the candidates that reach cutoff /
   LISTS in some list. All others stay below that in every list, hence below the
   cutoff in sum.
3. The collected ones are added up exactly, and those that reach the cutoff are ranked.

Queries are sent in pieces of about ``QUERIES`` vectors, so the broadcast doesn't
grow with the data. Candidates stay where they are; per task and query, k rows are
returned in phase 1 and little more than the final ones in phase 3.

Components are scaled and rounded down to integers. Vectors without an id, null ones and
those with a null or non-finite component take no part; shorter vectors count as
padded with zeros. Repeated rows are candidates each, but a query never finds rows with
its own id. A score, or a part of one, beyond 64 bits fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, read_table, spread

LISTS = 4
QUERIES = 1024
SCALE = 1024
_ROWS = 2048  # candidates scored at a time
_FOUND = "query_id bigint, vec_id bigint, score bigint"
_LOWEST = -(2**63)


def _vectors(batch: pa.RecordBatch, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer components (as floats) of the usable vectors, at least ``width`` wide."""
    ids, column = batch.column(0), batch.column(1)
    batch = batch.filter(pc.and_(pc.is_valid(ids), pc.is_valid(column)))
    ids, column = batch.column(0).to_numpy(), batch.column(1)
    lengths = pc.list_value_length(column).to_numpy()
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(ids)), lengths)
    starts = np.cumsum(lengths) - lengths
    out = np.zeros((len(ids), max(width, int(lengths.max(initial=0)))))
    out[rows, np.arange(len(flat)) - starts[rows]] = np.floor(SCALE * flat)
    usable = np.isfinite(out).all(axis=1)
    return ids[usable], out[usable]


def _partial_scores(x: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer scores of every list, query and candidate."""
    width = max(x.shape[1], queries.shape[1])
    x, queries = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (x, queries))
    bound = width * np.abs(x).max(initial=0) * np.abs(queries).max(initial=0)
    groups = np.array_split(np.arange(width), LISTS)
    if bound < 2**53:
        return np.stack([queries[:, g] @ x[:, g].T for g in groups]).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    partial = np.stack([whole(queries[:, g]) @ whole(x[:, g]).T if len(g) else np.zeros((len(queries), len(x)), object) for g in groups])
    partial.sum(axis=0).astype(np.int64)  # raises if a score doesn't fit
    return partial.astype(np.int64)


def _scored(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray):
    """Ids and partial scores of the candidates, piece by piece, and which pairs are a query with its own id."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            ids, x = _vectors(batch.slice(at, _ROWS), queries.shape[1])
            if len(ids):
                yield ids, _partial_scores(x, queries), query_ids[:, None] == ids[None, :]


def _heads(sent, k: int):
    """Phase 1: the k best candidates of each query among the heads of a task's lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
        for ids, partial, own in _scored(batches, query_ids, queries):
            total = partial.sum(axis=0)
            take = min(k + 1, len(ids))  # a query's own row may be among them
            heads = np.argpartition(partial, len(ids) - take, axis=2)[:, :, len(ids) - take:]
            for q in range(len(query_ids)):
                at = np.unique(heads[:, q])
                at = at[~own[q, at]]
                found, scores = np.concatenate([best[q][0], ids[at]]), np.concatenate([best[q][1], total[q, at]])
                keep = np.argsort(-scores, kind="stable")[:k]
                best[q] = found[keep], scores[keep]
        yield _rows(np.repeat(query_ids, [len(b[0]) for b in best]), *(np.concatenate(c) for c in zip(*best)))
    return run


def _sufficient(sent, cutoffs):
    """Phases 2 and 3: candidates that reach their share of the cutoff in some list, then those that reach it in sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        cutoff = cutoffs.value
        share = (cutoff + LISTS - 1) // LISTS  # rounded up
        for ids, partial, own in _scored(batches, query_ids, queries):
            q, c = np.nonzero((partial >= share[None, :, None]).any(axis=0) & ~own)
            score = partial[:, q, c].sum(axis=0)
            enough = score >= cutoff[q]
            yield _rows(query_ids[q[enough]], ids[c[enough]], score[enough])
    return run


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's k highest scores: query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.

    ``vectors`` has vec_id and embedding; ``is_query`` says which of its rows are queries.
    """
    spark = vectors.sparkSession
    rows = spread(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")))
    queries = vectors.where(is_query & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["vec_id"])
    pieces = max(1, ceil(queries.count() / QUERIES))
    results = []
    for piece in range(pieces):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(pieces)) == piece).toArrow().combine_chunks()
        query_ids, matrix = _vectors(pa.RecordBatch.from_arrays([c.combine_chunks() for c in asked.columns], asked.schema.names))
        if not len(query_ids):
            continue
        sent = spark.sparkContext.broadcast((query_ids, matrix))
        heads = rows.mapInArrow(_heads(sent, k), _FOUND)
        last = _best(heads, k).groupBy("query_id").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
        known = {r["query_id"]: r["score"] for r in last.collect()}  # at most one row per query of this piece
        cutoffs = spark.sparkContext.broadcast(np.array([known.get(q, _LOWEST) for q in query_ids.tolist()], dtype=np.int64))
        results.append(rows.mapInArrow(_sufficient(sent, cutoffs), _FOUND))
    found = spark.createDataFrame([], _FOUND)
    for more in results:
        found = found.union(more)
    return _best(materialize(found, "sufficient_scores"), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_products(read_table(spark, input_dir, "embeddings"), F.col("vec_id") % 100 == 0)
