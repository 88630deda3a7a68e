"""Benchmark decontamination by spaced-seed hashing.

A seed hashes the words that a fixed mask selects from a short stretch and
ignores the others, so two stretches that differ only in ignored words still
meet. Documents' seeds are joined with those of the benchmark; around each hit
both texts are laid side by side. Of all stretches in which at least ``min_share`` of
the words are equal, the one with most equal words decides: it must hold
``min_words`` of them (or the whole item, if shorter).

Case does not matter. Items shorter than the shortest mask are too common to be
evidence and match nothing, as do null and empty texts. Equal items are compared
once and reported under their smallest id; repeated document rows are reported
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import textbatch as tb
from quarry.llm.bitmap import broadcast_bitmap, contains
from quarry.session import materialize, read_table

#: 1 selects a word, 0 ignores it.
MASKS = ("11111111", "11011100111", "1110010110111")
MIN_WORDS = 12
MIN_SHARE = 0.8
_REGIONS = "region bigint, doc_id bigint, start bigint, words binary, seeds array<bigint>, places array<int>"
MATCHES = "doc_id bigint, item_id bigint, start bigint, n_words bigint, n_equal bigint"


def _seeds(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places where it fits into one text and the seeds there."""
    for number, mask in enumerate(MASKS):
        places = np.flatnonzero(tb.within(rows, len(mask)))
        seed = np.full(len(places), number + 1, dtype=np.uint64)
        for at in np.flatnonzero(np.array(list(mask)) == "1"):
            seed = seed * np.uint64(tb._WINDOW_FACTOR) + hashes[places + at]
        yield places, tb.mix(seed)


def _benchmark_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches):
        words = tb.words(*tb.buffers(batch.column("text")))
        rows = words.rows()
        ids = batch.column("item_id").to_numpy()
        for places, seeds in _seeds(words.hashes, rows):
            at = rows[places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds.view(np.int64)), pa.array(ids[at]), pa.array((places - words.first[at]).astype(np.int32))],
                ["seed", "item_id", "item_place"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches):
        words = tb.words(*tb.buffers(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array([words.hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])], pa.binary())],
            ["item_id", "item_words"])


def _find_regions(bitmap, reach: int):
    """Stretches of documents around possible hits, wide enough for the longest item on both sides."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 40)
        for batch in tb.slices(batches):
            words = tb.words(*tb.buffers(batch.column("text")))
            rows, ids = words.rows(), batch.column("doc_id").to_pylist()
            found = [(p[hit], s[hit]) for p, s in _seeds(words.hashes, rows) for hit in [contains(bitmap.value, s)]]
            places, seeds = (np.concatenate(x) for x in zip(*found))
            if not len(places):
                continue
            order = np.argsort(places, kind="stable")
            places, seeds = places[order], seeds[order].view(np.int64)
            at = rows[places]
            new = np.append(True, (at[1:] != at[:-1]) | (places[1:] > places[:-1] + reach))
            bounds = np.append(np.flatnonzero(new), len(places))
            out = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                row = at[a]
                start = max(words.first[row], places[a] - reach)
                end = min(words.first[row + 1], places[b - 1] + reach)
                out.append((next(numbers), ids[row], start - words.first[row], words.hashes[start:end].tobytes(), seeds[a:b],
                            (places[a:b] - start).astype(np.int32)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             [f.split()[0] for f in _REGIONS.split(", ")])
    return run


def best_stretch(equal: np.ndarray, min_share: float) -> tuple[int, int]:
    """The stretch ``[start, end)`` with most equal words among those where at least ``min_share`` are equal."""
    share = Fraction(min_share).limit_denominator(1000)
    gain = np.where(equal, share.denominator - share.numerator, -share.numerator)
    score, so_far = np.concatenate([[0], np.cumsum(gain)]), np.concatenate([[0], np.cumsum(equal)])
    # A stretch qualifies if the score at its end is not below that at its start; take the last such end for each start.
    later = np.maximum.accumulate(score[::-1])
    ends = len(equal) - np.searchsorted(later, score)
    start = int(np.argmax(so_far[ends] - so_far))
    inside = np.flatnonzero(equal[start: ends[start]])
    return (start + int(inside[0]), start + int(inside[-1]) + 1) if len(inside) else (start, start)


def _verify(min_words: int, min_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, start, region, item_id, item, shifts in zip(*(c.to_pylist() for c in batch.columns)):
                region, item = np.frombuffer(region, np.uint64), np.frombuffer(item, np.uint64)
                for shift in shifts:
                    a, b = max(0, shift), min(len(region), shift + len(item))
                    equal = region[a:b] == item[a - shift: b - shift]
                    first, last = best_stretch(equal, min_share)
                    same = int(equal[first:last].sum())
                    if same >= min(min_words, len(item)):
                        out.append((doc_id, item_id, start + a + first, last - first, same))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 [f.split()[0] for f in MATCHES.split(", ")])
    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
                       min_share: float = MIN_SHARE) -> DataFrame:
    """Per document and benchmark item that it holds words of, the longest matching stretch."""
    named = benchmark.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("bigint"), F.lit(-1)).alias("item_id"), F.lower("text").alias("text"))
    items = named.groupBy("text").agg(F.min("item_id").alias("item_id"))
    seeds = items.select("item_id", "text").mapInArrow(_benchmark_seeds, "seed bigint, item_id bigint, item_place int")
    words = items.select("item_id", "text").mapInArrow(_item_words, "item_id bigint, item_words binary")
    longest = words.agg(F.max(F.octet_length("item_words") / 8)).first()[0]
    reach = int(longest or 0) + max(map(len, MASKS))
    regions = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text")).mapInArrow(
        _find_regions(broadcast_bitmap(seeds, "seed", bits=26), reach), _REGIONS)
    regions = materialize(regions, "regions")
    # Hits carry their region's number only; its words follow once per item.
    hits = regions.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select(
        "region", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    lined_up = hits.join(seeds, "seed").groupBy("region", "item_id").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    checked = lined_up.join(regions.select("region", "doc_id", "start", "words"), "region").join(words, "item_id").select(
        "doc_id", "start", "words", "item_id", "item_words", "shifts")
    found = checked.mapInArrow(_verify(min_words, min_share), MATCHES)
    best = F.max(F.struct("n_equal", -F.col("start"), "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words", "best.n_equal")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, as they were; rows without a doc_id stay."""
    return docs.join(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Benchmark passages in the documents of the input folder."""
    return benchmark_overlaps(read_table(spark, input_dir, "documents"), read_table(spark, input_dir, "benchmark"))
