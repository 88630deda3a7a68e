"""Fill-in-the-middle examples: texts cut at unit boundaries that a wavelet matrix finds.

Every byte of a text belongs to a character class. A wavelet matrix over the
classes counts any class before any place (rank) in a few steps. A unit (line,
sentence or word) ends after each byte of some classes, so the ranks of these
classes add up to the number of boundaries before a place, and bisection on that
sum finds the place of any boundary. Ranks of continuation bytes turn places into
code points. One matrix covers all texts of a batch, and every text is answered
at once; only places leave the Python worker.

A null text is empty; empty texts and those that hold a control string stay as they
are. Repeated rows give equal results, a null doc_id counts as an empty one, and
other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import textbatch as tb
from quarry.session import read_table

OTHER, NEWLINE, SPACE, SENTENCE_MARK, CONTINUATION = range(5)
_CLASS_BITS = 3
_CLASSES = np.zeros(256, dtype=np.uint8)
_CLASSES[10] = NEWLINE
_CLASSES[[9, 11, 12, 13, 32]] = SPACE
_CLASSES[[ord(c) for c in ".!?"]] = SENTENCE_MARK
_CLASSES[0x80:0xC0] = CONTINUATION
#: Classes after which each kind of unit ends.
UNITS = {"line": (NEWLINE,), "sentence": (NEWLINE, SENTENCE_MARK), "word": (NEWLINE, SPACE)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class WaveletMatrix:
    """Counts of a symbol before a place, for small symbols; places may be arrays."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.size, self.levels = len(symbols), []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((bit, words, before, len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` symbols are ``symbol``."""
        start = np.zeros(1, np.int64)
        for bit, words, before, zeros in self.levels:
            places, start = (self._next(p, symbol >> bit & 1, words, before, zeros) for p in (places, start))
        return places - start

    @staticmethod
    def _next(places: np.ndarray, one: int, words: np.ndarray, before: np.ndarray, zeros: int) -> np.ndarray:
        at = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[at] + np.bitwise_count(words[at] & below)
        return zeros + ones if one else places - ones


def _boundaries(matrix: WaveletMatrix, ends: tuple[int, ...], places: np.ndarray) -> np.ndarray:
    return sum(matrix.rank(c, places) for c in ends)


def _locate(matrix: WaveletMatrix, ends: tuple[int, ...], count: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest places in [low, high] with at least ``count`` boundaries before them, or high."""
    while (low < high).any():
        middle = (low + high) >> 1
        enough = _boundaries(matrix, ends, middle) >= count
        low, high = np.where(enough | (low >= high), low, middle + 1), np.where(enough, middle, high)
    return high


def cut_places(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str = "line") -> tuple[np.ndarray, ...]:
    """Units of each text, and the code points before the cuts that lie ``first`` and ``second`` (modulo units + 1) units in."""
    ends = UNITS[unit]
    offsets, data = tb.buffers(texts)
    matrix = WaveletMatrix(_CLASSES[data], _CLASS_BITS)
    starts, stops = offsets[:-1], offsets[1:]
    before = _boundaries(matrix, ends, starts)
    last = np.where(stops > starts, _CLASSES[data[np.maximum(stops, 1) - 1]] if len(data) else 0, ends[0])
    units = _boundaries(matrix, ends, stops) - before + ~np.isin(last, ends)
    cuts = np.sort(np.stack([first % (units + 1), second % (units + 1)]), axis=0)
    places = [_locate(matrix, ends, before + cut, starts, stops) for cut in cuts]
    skipped = matrix.rank(CONTINUATION, starts)
    return units, *[p - starts - (matrix.rank(CONTINUATION, p) - skipped) for p in places]


def _cuts(unit: str):
    def run(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, first, second], ["text", "first", "second"])
        found = [cut_places(b.column("text"), b.column("first").to_numpy(), b.column("second").to_numpy(), unit)
                 for b in tb.slices(iter([batch]))]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "a", "b"])
    return F.arrow_udf(run, "n bigint, a bigint, b bigint")


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th 32-bit number drawn for a document, from its doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("bigint")


def infill_examples(docs: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """One example per document: doc_id, n (units), form, prefix_chars, middle_chars and output.

    ``percent`` of the documents are cut; of these, ``suffix_first`` percent put
    the suffix before the prefix (form spm), the others after it (psm). The
    rest is plain: the text as it was, without prefix_chars and middle_chars.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.lit(False)
    for control in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(control))
    form = (F.when((text == "") | marked | (_draw(seed, 2) % 100 >= percent), "plain")
            .when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm"))
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"), _draw(seed, 0).alias("first"), _draw(seed, 1).alias("second"))
    cut = cut.withColumn("cut", _cuts(unit)("text", "first", "second"))
    prefix, middle = F.expr("substring(text, 1, int(cut.a))"), F.expr("substring(text, int(cut.a) + 1, int(cut.b - cut.a))")
    suffix = F.expr("substring(text, int(cut.b) + 1)")
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    is_cut = F.col("form") != "plain"
    return cut.select("doc_id", F.col("cut.n").alias("n"), "form", F.when(is_cut, F.col("cut.a")).alias("prefix_chars"),
                      F.when(is_cut, F.expr("cut.b - cut.a")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    between = lambda left, right: F.substring_index(F.substring_index(output, right, 1), left, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))


def infill_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Line-cut examples of all documents, with checksums of the example and of the text read back from it."""
    examples = infill_examples(read_table(spark, input_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
