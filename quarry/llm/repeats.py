"""Substring deduplication by relative Lempel-Ziv parsing.

Every text is parsed greedily into factors against an index of the phrases of
all texts: at each word, the factor runs on as long as the phrase of ``length``
words that starts at the next word is also found elsewhere, in another text or
at another place of the same one. A factor that is at least one phrase long is a
duplicate span; its ends are where the next phrase is found nowhere else.

The index never gathers all phrases. Any two equal phrases contain the same
smallest hash of a shorter run of words, so these hashes (about one in ten
words) are counted first. Only phrases whose hash occurs twice are dealt out by
their own hash, compared there, and answered to the slice of texts they came
from. Equal phrases of a slice are sent once, so a passage that a third of all
texts share costs each task a row per slice.

Null and empty texts have no words. Texts shorter than a phrase stay whole.
Repeated rows are copies of each other. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import textbatch as tb
from quarry.llm.bitmap import broadcast_bitmap, contains
from quarry.session import read_table

LENGTH = 35
#: Bytes of text for each task that compares phrases. It needs about 20 bytes for a phrase, and a phrase starts at each word.
COMPARED = 128 << 20
_SENT_FOR_SEVERAL = np.uint32(1 << 31)
_ASKED = "part int, slice bigint, hashes binary, places binary, texts binary, known binary"
_ANSWERED = "slice bigint, places binary, texts binary"
FACTORS = "doc_id bigint, text_hash bigint, starts array<int>, ends array<int>"
KEPT = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"


def _sliding(best, values: np.ndarray, n: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over every ``n`` consecutive values."""
    width = 1
    while 2 * width <= n:
        values, width = best(values[:-width], values[width:]), 2 * width
    return best(values[: len(values) - (n - width)], values[n - width:]) if n > width else values


def _phrases(batch: pa.RecordBatch, length: int) -> tuple[tb.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the hashes of their short runs, each phrase's smallest such hash, and which phrases lie in one text."""
    words = tb.words(*tb.buffers(batch.column("text")))
    run = length // 2 + 1
    runs = tb.mix(tb.window_hashes(words.hashes, run))
    if len(words.hashes) < length:
        nothing = np.zeros(0, np.uint64)
        return words, nothing, nothing, nothing.astype(bool), words.rows()
    rows = words.rows()
    return words, runs, _sliding(np.minimum, runs, length - run + 1), tb.within(rows, length), rows


def _repeated_marks(docs: DataFrame, length: int) -> DataFrame:
    """The smallest hashes that occur at two places at least."""
    span = length - (length // 2 + 1) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.slices(batches):
            _, runs, smallest, whole, _ = _phrases(batch, length)
            if not len(smallest):
                continue
            padded = np.zeros(len(smallest) + 2 * (span - 1), np.uint64)
            padded[span - 1: span - 1 + len(smallest)] = smallest * whole
            chosen = runs[_sliding(np.maximum, padded, span) == runs]
            marks, counts = np.unique(chosen, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int64))], ["mark", "n"])

    marks = docs.select("text").mapInArrow(run, "mark bigint, n bigint")
    return marks.groupBy("mark").agg(F.sum("n").alias("n")).where("n > 1")


def _ask(marks, length: int, parts: int):
    """Deal out the phrases that may occur twice, by hash, and one row with the texts of the slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for number, batch in enumerate(tb.slices(batches)):
            words, _, smallest, whole, _ = _phrases(batch, length)
            places = np.flatnonzero(whole)
            places = places[contains(marks.value, smallest[places])]
            if not len(places):
                continue
            hashes = tb.mix(tb.window_hashes(words.hashes, length)[places])
            order = np.argsort(hashes, kind="stable")
            hashes, places = hashes[order], places[order].astype(np.uint32)
            new = np.append(True, hashes[1:] != hashes[:-1])
            several = ~(new & np.append(new[1:], True))
            known = places[several]
            sent = np.where(several, places | _SENT_FOR_SEVERAL, places)[new]
            hashes = hashes[new]
            cuts = np.searchsorted(hashes >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(parts))
            texts = np.stack([batch.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy(),
                              batch.column("text_hash").to_numpy(), words.first[:-1]])
            slice_id, rows = partition * 2**32 + number, []
            for part in range(parts):
                a, b = cuts[part], cuts[part + 1]
                if b > a:
                    rows.append((part, slice_id, hashes[a:b].tobytes(), sent[a:b].tobytes(), None, None))
            rows.append(((partition + number) % parts, slice_id, None, None, texts.tobytes(), known.tobytes()))
            types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             [f.split()[0] for f in _ASKED.split(", ")])
    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each slice which of its phrases another slice has too."""
    names = [f.split()[0] for f in _ANSWERED.split(", ")]
    types = [pa.int64(), pa.binary(), pa.binary()]
    hashes, places, slices = [], [], []
    for batch in batches:
        through = []
        for _, slice_id, h, p, texts, known in zip(*(c.to_pylist() for c in batch.columns)):
            if texts is None:
                hashes.append(np.frombuffer(h, np.uint64))
                places.append(np.frombuffer(p, np.uint32))
                slices.append((slice_id, len(places[-1])))
            else:
                through.append((slice_id, known, texts))
        if through:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*through), types)], names)
    if not hashes:
        return
    keys, places = np.concatenate(hashes), np.concatenate(places)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    found &= places < _SENT_FOR_SEVERAL
    at, rows = 0, []
    for slice_id, n in slices:
        if found[at: at + n].any():
            rows.append((slice_id, places[at: at + n][found[at: at + n]].tobytes(), None))
        at += n
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _parse(length: int):
    """Join the repeated phrases of one slice into the factors of its texts."""
    def run(table: pa.Table) -> pa.Table:
        texts = np.frombuffer(next(t for t in table.column("texts").to_pylist() if t is not None), np.int64).reshape(3, -1)
        places = np.sort(np.concatenate([np.frombuffer(p, np.uint32) for p in table.column("places").to_pylist()])).astype(np.int64)
        rows = np.searchsorted(texts[2], places, "right") - 1
        new = np.ones(len(places), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (places[1:] > places[:-1] + length)
        starts, last = places[new], places[np.append(np.flatnonzero(new)[1:] - 1, len(places) - 1)] if len(places) else places
        of = rows[new]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else of
        offsets = pa.array(np.append(first, len(of)).astype(np.int32))
        base = texts[2][of]
        owners = of[first]
        return pa.table({
            "doc_id": texts[0][owners], "text_hash": texts[1][owners],
            "starts": pa.ListArray.from_arrays(offsets, pa.array((starts - base).astype(np.int32))),
            "ends": pa.ListArray.from_arrays(offsets, pa.array((last + length - base).astype(np.int32)))})
    return run


def _with_hash(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


def duplicate_factors(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per text with any, the word ranges ``[start, end)`` whose phrases of ``length`` words occur elsewhere too."""
    marks = broadcast_bitmap(_repeated_marks(docs, length), "mark")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / COMPARED))
    asked = _with_hash(docs).mapInArrow(_ask(marks, length, parts), _ASKED)
    answered = asked.repartitionById(parts, "part").mapInArrow(_answer, _ANSWERED)
    return answered.groupBy("slice").applyInArrow(_parse(length), FACTORS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.slices(batches):
        offsets, data = tb.buffers(batch.column("text"))
        words = tb.words(offsets, data)
        starts, ends = batch.column("starts"), batch.column("ends")
        sizes = np.array([len(s) if s is not None else 0 for s in starts.to_pylist()])
        base = np.repeat(words.first[:-1], sizes)
        steps = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(steps, base + starts.flatten().to_numpy(), 1)
        np.add.at(steps, base + ends.flatten().to_numpy(), -1)
        kept = np.cumsum(steps)[:-1] == 0
        # Copy the bytes of kept words, each followed by the byte after it, which becomes the space between words.
        inside = np.zeros(len(data) + 2, np.int8)
        inside[words.starts[kept]] += 1
        inside[words.ends[kept]] -= 1
        take = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
        lengths = (words.ends - words.starts + 1)[kept]
        stops = np.cumsum(lengths)
        out = np.full(int(stops[-1]) if len(stops) else 0, 32, np.uint8)
        letters = np.ones(len(out), dtype=bool)
        letters[stops - 1] = False
        out[letters] = data[take[:-1]]
        kept_before = np.concatenate([[0], np.cumsum(kept)])[words.first]
        bounds = np.concatenate([[0], stops])[kept_before]
        raw = out.tobytes()
        texts = [raw[a: max(a, b - 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words.counts()), pa.array(words.counts() - np.diff(kept_before)),
             pa.array(texts, pa.binary()).cast(pa.string())], [f.split()[0] for f in KEPT.split(", ")])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document with the words of its duplicate spans taken out; kept words are joined by single spaces."""
    factors = duplicate_factors(docs, length).dropDuplicates(["doc_id", "text_hash"]).withColumnRenamed("doc_id", "known_id")
    rows = _with_hash(docs).withColumn("known_id", F.coalesce("doc_id", F.lit(0)))  # factors of rows without an id are under 0
    joined = rows.join(factors, ["known_id", "text_hash"], "left")
    return joined.select("doc_id", "text", "starts", "ends").mapInArrow(_cut, KEPT)


def without_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of every document, as word counts and a digest."""
    kept = remove_repeats(read_table(spark, input_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
