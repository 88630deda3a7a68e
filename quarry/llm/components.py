"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import discard, materialize

#: Links that a task holds at a time.
_PIECE = 1 << 20


def stars(links: np.ndarray) -> np.ndarray:
    """Links (two columns) that join every node to the smallest one of its component among ``links``."""
    nodes, ends = np.unique(links, return_inverse=True)
    ends = ends.reshape(-1, 2)
    low = np.arange(len(nodes))
    while len(ends):
        roots = low[ends]
        ends = ends[roots[:, 0] != roots[:, 1]]
        np.minimum.at(low, low[ends].max(axis=1), low[ends].min(axis=1))
        while (low[low] != low).any():
            low = low[low]
    moved = np.flatnonzero(low != np.arange(len(nodes)))
    return np.stack([nodes[moved], nodes[low[moved]]], axis=1)


def _join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by fewer ones with the same components, a piece at a time."""
    def joined() -> pa.RecordBatch:
        found = stars(np.concatenate(held))
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    held, size = [], 0
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
        size += batch.num_rows
        if size >= _PIECE:
            yield joined()
            held, size = [], 0
    if size:
        yield joined()


def _smallest(links: DataFrame) -> DataFrame:
    """Each link's ``a`` with its smallest neighbour (or itself)."""
    return links.join(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "a")


def _unsettled(links: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or has both a smaller and a larger one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not per_node.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (bigint columns a and b) with its component's smallest node: columns node, component.

    Each task first joins the links it has. Then rounds alternate between
    linking a node's larger and its smaller neighbours to the smallest one until
    every component is a star. Links of a node to itself count for nothing.
    """
    links = links.where("a != b").select("a", "b").mapInArrow(_join_locally, "a bigint, b bigint")
    links = materialize(links.distinct(), "links")  # the rounds read them many times
    while _unsettled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _smallest(large.where("a != b").distinct())
        moved = small.select("b", "low").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        before, links = links, materialize(moved.union(small.select("a", "low")).distinct(), "components")
        discard(before)
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(links.select("b", "b").distinct())
