"""Language-model scoring with prediction by partial matching (PPM).

Every byte of a text is predicted from up to six bytes before it, across word
borders, with method D escape estimates and symbol exclusion: after an escape to
a shorter context, symbols that the longer one already offered are left out. A
text's log probability is the sum over its bytes and its end.

A gram is a byte with the six before it. Its probability is the same wherever it
stands, so the grams of all documents are counted and scored once, as a table
that grows with the corpus. All grams that share their last three context bytes
are scored in one place, since they hold every count of their longer contexts;
counts for shorter contexts have at most 2^24 entries and go to every task. So do
the scores of the most frequent grams and the counts of the most frequent words
(at most ``TABLE_TERMS`` together, whatever the input); the others are joined.

A-Z count as a-z, and any run of white space as one space; a space follows the
last word too. A null text is empty and has only its end. Repeated rows are scored
each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import textbatch as tb
from quarry.session import discard, materialize, read_table

DEPTH = 6
#: Contexts up to this length have their counts sent to every task.
SHORT = 2
TABLE_TERMS = 1 << 21
FOLDS, HELD_OUT_FOLD = 7, 2
#: Stands before a text and for its end; no word holds a line feed.
TEXT_END = 10
_SLICE = 2 << 20
_WORD = np.uint64(1 << 63)
_HELD_OUT = np.uint64(1 << 62)
_TERMS = "term bigint, n_train bigint, n_all bigint"
_PARTIAL = ("row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
            "score double, other_words array<bigint>, other_grams array<bigint>")


class Level(NamedTuple):
    """Branches (context and next byte) and contexts of one length, each sorted, with their counts.

    ``shared`` is how often the next shorter context was followed by the
    symbols that this context offers: what exclusion takes off there. All counts
    end in a spare 0, for keys that are not there.
    """

    branches: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    shared: np.ndarray


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Lookup:
    """Places of keys in an unsorted table, by hashing; keys that lose their slot to another go to the next, smaller table."""

    def __init__(self, keys: np.ndarray):
        self.tables, left = [], np.arange(len(keys), dtype=np.int32)
        while len(left):
            bits = int(2 * len(left)).bit_length()
            factor = np.uint64(pow(tb._FACTOR, 2 * len(self.tables) + 1, 2**64))
            slots = (keys[left] * factor) >> np.uint64(64 - bits)
            places = np.full(1 << bits, -1, dtype=np.int32)
            places[slots] = left
            held = np.where(places >= 0, keys[places], 0)
            self.tables.append((factor, np.uint64(64 - bits), held, places))
            left = left[places[slots] != left]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        at, open_ = np.full(len(keys), -1, dtype=np.int32), None
        for factor, shift, held, places in self.tables:
            wanted = keys if open_ is None else keys[open_]
            slots = (wanted * factor) >> shift
            hit = held[slots] == wanted
            found = np.where(hit, places[slots], -1)
            if open_ is None:
                at, open_ = found, np.flatnonzero(~hit)
            else:
                at[open_] = found
                open_ = open_[~hit]
        return at


def text_grams(words: tb.Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams of each text's bytes and end, and each text's first one (with a final end).

    The nearest context byte is the highest of seven, the predicted byte the lowest.
    """
    sizes = words.ends - words.starts
    before = np.concatenate([[0], np.cumsum(sizes + 1)])
    texts = np.arange(len(words.first))
    first = before[words.first] + texts
    row_gap = np.repeat(DEPTH * (texts[:-1] + 1) + texts[:-1], words.counts())
    begins = before[:-1] + row_gap
    letters = np.full(first[-1] + DEPTH * (len(texts) - 1), 32, dtype=np.uint8)
    place = np.arange(sizes.sum()) - np.repeat(before[:-1] - np.arange(len(sizes)), sizes)
    letters[np.repeat(begins, sizes) + place] = tb.LOWER[data[np.repeat(words.starts, sizes) + place]]
    starts = first[:-1] + DEPTH * texts[:-1]
    pads = (starts[:, None] + np.arange(DEPTH)).ravel()
    letters[pads] = TEXT_END
    letters[first[1:] + DEPTH * texts[1:] - 1] = TEXT_END
    grams = letters.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        grams[back:] |= letters[:-back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
    chosen = np.ones(len(letters), dtype=bool)
    chosen[pads] = False
    return grams[chosen], first


def _word_terms(hashes: np.ndarray) -> np.ndarray:
    """Words as numbers that no gram has: negative as signed ones."""
    return (tb.mix(hashes) | _WORD) & ~_HELD_OUT


#: Counts the ends of texts among the words.
END_WORD = _word_terms(tb.span_hashes(np.array([TEXT_END], np.uint8), np.array([0]), np.array([1])))[0]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, of the ends of texts, and of grams."""
    for batch in tb.slices(batches, limit=_SLICE):
        offsets, data = tb.buffers(batch.column("text"))
        words = tb.words(offsets, data, lower=True)
        grams, first = text_grams(words, data)
        held_out = np.where(batch.column("held_out").to_numpy(zero_copy_only=False), _HELD_OUT, np.uint64(0))
        ends = np.full(batch.num_rows, END_WORD)
        for terms, each in ((_word_terms(words.hashes), words.counts()), (ends, 1), (grams, np.diff(first))):
            found, counts = np.unique(terms | np.repeat(held_out, each), return_counts=True)
            train = np.where(found & _HELD_OUT, 0, counts)
            yield pa.RecordBatch.from_arrays([pa.array((found & ~_HELD_OUT).view(np.int64)), pa.array(train), pa.array(counts)],
                                             [f.split()[0] for f in _TERMS.split(", ")])


def _branches(grams: np.ndarray, depth: int) -> np.ndarray:
    """The last ``depth`` context bytes and the predicted byte."""
    return (grams >> np.uint64(8 * (DEPTH + 1 - depth)) << np.uint64(8)) | (grams & np.uint64(255))


def build_level(branches: np.ndarray, counts: np.ndarray, shorter: Level | None) -> Level:
    """Sum the counts of branches of one length; ``shorter`` is the level below."""
    branches, at = np.unique(branches, return_inverse=True)
    counts = np.bincount(at, counts, len(branches))
    contexts, at = np.unique(branches >> np.uint64(8), return_inverse=True)
    below = np.zeros(len(branches))
    if shorter:
        below = shorter.counts[_find(shorter.branches, (branches >> np.uint64(16) << np.uint64(8)) | (branches & np.uint64(255)))[0]]
    spare = lambda amounts: np.append(amounts, 0.0)
    n = len(contexts)
    return Level(branches, spare(counts), contexts, spare(np.bincount(at, counts, n)), spare(np.bincount(at, minlength=n)),
                 spare(np.bincount(at, below, n)))


def gram_scores(grams: np.ndarray, counts: np.ndarray, short: list[Level]) -> np.ndarray:
    """Base-10 log probability of each gram's last byte after the others.

    ``counts`` are those in training texts. The grams must hold all that share
    their last ``SHORT + 1`` context bytes.
    """
    levels, trained = list(short), counts > 0
    for depth in range(len(short), DEPTH + 1):
        levels.append(build_level(_branches(grams[trained], depth), counts[trained], levels[-1]))
    log_p, open_ = np.zeros(len(grams)), np.ones(len(grams), dtype=bool)
    taken, taken_kinds = np.zeros(len(grams)), np.zeros(len(grams))
    for depth in range(DEPTH, -1, -1):
        level, branches = levels[depth], _branches(grams, depth)
        context, known = _find(level.contexts, branches >> np.uint64(8))
        branch, seen = _find(level.branches, branches)
        kinds, total = level.distinct[context] - taken_kinds, level.totals[context] - taken
        now = open_ & known & (kinds > 0)
        log_p[now] += np.log10(np.where(seen, level.counts[branch] - 0.5, kinds / 2)[now] / total[now])
        open_ &= ~seen
        taken, taken_kinds = np.where(known, level.shared[context], 0), np.where(known, level.distinct[context], 0)
    log_p[open_] -= np.log10(np.maximum(256 - taken_kinds[open_], 1))
    return log_p


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join and cut sorted batches so that grams with the same last ``SHORT + 1`` context bytes stay together."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        context = batch.column("term").to_numpy() >> (8 * (DEPTH - SHORT))
        cut = int(np.searchsorted(context, context[-1]))
        if held and context[0] != held[-1].column("term")[-1].as_py() >> (8 * (DEPTH - SHORT)) or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _score_grams(short):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_contexts(batches):
            scores = gram_scores(table["term"].to_numpy().view(np.uint64), table["n_train"].to_numpy(), short.value)
            yield from table.append_column("score", pa.array(scores)).combine_chunks().to_batches()
    return run


def _most_frequent(rows: DataFrame, column: str, limit: int) -> int:
    """The smallest power of two that at most ``limit`` rows reach in ``column``."""
    sizes = dict(rows.groupBy(F.floor(F.log2(column)).cast("int")).count().collect())  # at most 64 rows
    total, power = 0, max(sizes, default=0) + 1
    while power and total + sizes.get(power - 1, 0) <= limit:
        power -= 1
        total += sizes.get(power, 0)
    return 2**power


def _score_texts(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts, scores = table.value
        lookup, log_counts = Lookup(terms), np.append(np.log10(counts + 1), 0)
        known, scores = np.append(counts > 0, False), np.append(scores, 0)
        row = TaskContext.get().partitionId() << 40
        for batch in tb.slices(batches, limit=_SLICE):
            offsets, data = tb.buffers(batch.column("text"))
            words = tb.words(offsets, data, lower=True)
            grams, first = text_grams(words, data)
            own = _word_terms(words.hashes)
            word, gram = lookup.find(own), lookup.find(grams)  # -1 is the spare last entry
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + batch.num_rows)), batch.column("doc_id"), batch.column("held_out"),
                pa.array(words.counts()), pa.array(tb.per_row(known[word], words.first)),
                pa.array(tb.per_row_float(log_counts[word], words.first)), pa.array(tb.per_row_float(scores[gram], first)),
                _missing(own, word, words.first), _missing(grams, gram, first),
            ], [f.split()[0] for f in _PARTIAL.split(", ")])
            row += batch.num_rows
    return run


def _missing(terms: np.ndarray, at: np.ndarray, first: np.ndarray) -> pa.Array:
    """Per text, the terms that the lookup does not hold."""
    ends = np.concatenate([[0], np.cumsum(at < 0)])[first]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(terms[at < 0].view(np.int64)))


def text_scores(docs: DataFrame) -> DataFrame:
    """Scores of all texts under a unigram base and under the PPM model, both learned from rows not ``held_out``.

    ``docs`` has doc_id, text and held_out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "held_out")
    terms = materialize(docs.select("text", "held_out").mapInArrow(_count_terms, _TERMS)
                        .groupBy("term").agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")), "terms")
    words, grams = terms.where("term < 0"), terms.where("term >= 0")
    train_tokens, distinct = words.where("n_train > 0").agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count("term")).first()
    end_count = (words.where(F.col("term") == int(END_WORD.view(np.int64))).select("n_train").first() or (0,))[0]

    branch = F.shiftleft(F.shiftright("term", 8 * (DEPTH + 1 - SHORT)), 8).bitwiseOR(F.col("term").bitwiseAND(F.lit(255)))
    counted = grams.where("n_train > 0").groupBy(branch.alias("branch")).agg(F.sum("n_train").alias("n")).toArrow()
    branches, counts, short = counted["branch"].to_numpy().view(np.uint64), counted["n"].to_numpy(), []
    for depth in range(SHORT + 1):
        nearest = branches >> np.uint64(8 * (SHORT + 1 - depth)) << np.uint64(8)
        short.append(build_level(nearest | (branches & np.uint64(255)), counts, short[-1] if short else None))
    context = F.shiftright("term", 8 * (DEPTH - SHORT))
    scored_grams = grams.repartition(context).sortWithinPartitions("term").mapInArrow(
        _score_grams(spark.sparkContext.broadcast(short)), f"{_TERMS}, score double")
    scored = materialize(scored_grams.unionByName(words.withColumn("score", F.lit(0.0))), "scored_terms")
    discard(terms)

    enough = _most_frequent(scored, "n_all", TABLE_TERMS)
    top = scored.where(F.col("n_all") >= enough).select("term", "n_train", "score").toArrow()
    table = spark.sparkContext.broadcast((top["term"].to_numpy().view(np.uint64), top["n_train"].to_numpy(), top["score"].to_numpy()))

    texts = materialize(docs.mapInArrow(_score_texts(table), _PARTIAL), "scored_texts")
    others = texts.select("row", F.explode(F.concat("other_words", "other_grams")).alias("term")).join(
        scored.where(F.col("n_all") < enough), "term")
    word = F.col("term") < 0
    rest = others.groupBy("row").agg(
        F.sum((word & (F.col("n_train") > 0)).cast("int")).alias("more_known"),
        F.sum(F.when(word, F.log10(F.col("n_train") + 1)).otherwise(0)).alias("more_counts"), F.sum("score").alias("more_score"))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    n_tokens = F.col("n_tokens") + 1
    return texts.join(rest, "row", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), (plus("n_known", "more_known") + int(end_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (plus("log_counts", "more_counts") + float(np.log10(end_count + 1))
         - n_tokens * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        plus("score", "more_score").alias("score"))


def document_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document; one of seven folds, by a checksum of the id, is held out from learning."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    docs = read_table(spark, input_dir, "documents")
    return text_scores(docs.select("doc_id", "text", (fold == HELD_OUT_FOLD).alias("held_out")))
