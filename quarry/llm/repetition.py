"""Repetition rules: how much of a text lies in n-grams and lines that it repeats.

Every text is measured whole. Rolling hashes find each n-gram length's
repeated windows; a text fails when the characters inside repeats (the first
occurrence is none), or inside repeated lines, exceed the length's share of all
word characters. Texts of fewer than ``min_words`` words, texts made mostly of
repeated three-word windows and texts full of symbols fail too.

Nulls and empty texts have no words and fail as too short. Repeated rows and
equal ids are judged one by one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm import textbatch as tb
from quarry.session import read_table

#: n-gram length in words: the largest share of word characters that its repeats may cover.
NGRAM_SHARES = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
LINE_SHARE = 0.30
#: The largest share of symbol characters.
SYMBOL_SHARE = 0.05
MIN_WORDS = 50
SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, dup_line_share double, dup_ngram_share double, base_failed boolean, kept boolean")
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    any_of, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    any_of[order[1:]] = later[order[1:]] = same
    any_of[order[:-1]] |= same
    return any_of, later


def _row_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return tb.mix(hashes) ^ tb.mix(rows.astype(np.uint64) + np.uint64(1))


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of all lines that hold at least a character."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    next_breaks = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
    stops = np.minimum(text_ends, next_breaks)
    full = stops > starts
    return starts[full], stops[full]


def measure(offsets: np.ndarray, data: np.ndarray, ngram_shares: dict[int, float] = NGRAM_SHARES) -> dict:
    """Counts and shares of each text of a batch, as arrays."""
    n_rows = len(offsets) - 1
    words = tb.words(offsets, data)
    rows, n_words = words.rows(), words.counts()
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = chars[words.ends] - chars[words.starts]
    total_chars = tb.per_row(word_chars, words.first)

    starts, ends = _lines(data, offsets)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    with_word = last > first
    starts, ends, first, last = (x[with_word] for x in (starts, ends, first, last))
    line_rows = np.searchsorted(offsets, starts, "right") - 1
    _, later = _repeats(_row_keys(tb.span_hashes(data, starts, ends), line_rows))
    sums = np.concatenate([[0], np.cumsum(word_chars)])
    dup_line_chars = np.bincount(line_rows, (sums[last] - sums[first]) * later, n_rows)

    def repeated(n: int, with_first: bool = False) -> np.ndarray:
        """Words inside n-word windows that their text already held before (or holds twice at all)."""
        places = np.flatnonzero(tb.within(rows, n))
        twice, again = _repeats(_row_keys(tb.window_hashes(words.hashes, n)[places], rows[places]))
        return tb.covered(places[twice if with_first else again], n, len(rows))

    excess, largest = np.zeros(n_rows, dtype=bool), np.zeros(n_rows)
    whole = np.maximum(total_chars, 1)
    for n, share in ngram_shares.items():
        part = tb.per_row(word_chars * repeated(n), words.first) / whole
        excess |= part > share
        largest = np.maximum(largest, part)
    return {
        "n_words": n_words, "word_chars": total_chars, "n_symbols": tb.per_row(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_rows[later], minlength=n_rows),
        "n_repeat_words": tb.per_row(repeated(3, with_first=True), words.first),
        "dup_line_share": dup_line_chars / whole, "dup_ngram_share": largest, "ngrams_exceed": excess,
    }


def repetition_scores(docs: DataFrame, min_words: int = MIN_WORDS, line_share: float = LINE_SHARE,
                      symbol_share: float = SYMBOL_SHARE, ngram_shares: dict[int, float] | None = None) -> DataFrame:
    """Per document, its repetition measures and whether it is kept."""
    ngram_shares = dict(ngram_shares or NGRAM_SHARES)
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.slices(batches):
            m = measure(*tb.buffers(batch.column("text")), ngram_shares)
            failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
            m["base_failed"] = failed
            m["kept"] = ~(failed | m.pop("ngrams_exceed") | (m["dup_line_share"] > line_share)
                          | (m["n_symbols"] > symbol_share * m["word_chars"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(m[n]) for n in names[1:])], names)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def repetition_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Judge every document of the input folder by its repetition."""
    return repetition_scores(read_table(spark, input_dir, "documents"))
