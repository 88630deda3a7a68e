"""Harmonic packing of tokenized documents into training sequences.

Token counts fall into reciprocal classes of the capacity: class k holds the
lengths of which k fit into a sequence, but not k + 1. Every sequence of a
class takes exactly k pieces, so each worker fills sequences of its own as
documents pass by and nothing is shuffled. A document longer
than the capacity gives full sequences first; a length that would leave more
than ``1 - min_fill`` of its class's sequences empty is cut at the next class's
full size. What a worker has left of each class at the end (under k pieces, whatever
the input) it packs first-fit, longest first, so only its last sequence or two have room left.

A null text is empty and gives its end-of-document token only. Repeated rows
are packed each. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import textbatch as tb
from quarry.session import read_table

CAPACITY = 2048
MIN_FILL = 0.97
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte-level BPE cuts a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
#: Sequences that a worker may number.
_PER_WORKER = 1 << 40


class Encoder:
    """Token ids of texts, as the byte-level BPE of a ``tokenizers`` file gives them.

    tiktoken does the merging: it takes the file's vocabulary and gives the same
    ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        stored = json.loads(tokenizer_json)
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self._special = list(special)
        self._encoding = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers; the special tokens' strings count as those tokens."""
        if any(s in text for s in self._special):
            ids = self._encoding.encode(text, allowed_special="all")
        else:
            ids = self._encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def cut_lengths(tokens: int, capacity: int = CAPACITY, min_fill: float = MIN_FILL) -> list[int]:
    """Lengths of the pieces of a document of ``tokens`` ids."""
    out = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        fit = capacity // rest
        piece = rest if fit * rest >= min_fill * capacity else capacity // (fit + 1)
        out.append(piece)
        rest -= piece
    return out


class Filler:
    """The sequences of one worker; a piece is (doc_id, start, length, ids, doc_tokens)."""

    def __init__(self, worker: int, capacity: int):
        self._capacity, self._next = capacity, worker * _PER_WORKER
        self._waiting: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self._next, offset
            offset += piece[2]
        self._next += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Keep a piece until its class's sequence is complete, then give the whole sequence."""
        fit = self._capacity // piece[2]
        self._waiting[fit].append(piece)
        if len(self._waiting[fit]) == fit:
            yield from self._close(self._waiting.pop(fit))

    def finish(self) -> Iterator[tuple]:
        bins: list[tuple[int, list[tuple]]] = []
        for piece in sorted(chain(*self._waiting.values()), key=lambda p: -p[2]):
            at = next((i for i, (room, _) in enumerate(bins) if room >= piece[2]), len(bins))
            if at == len(bins):
                bins.append((self._capacity, []))
            room, pieces = bins[at]
            bins[at] = room - piece[2], [*pieces, piece]
        for _, pieces in bins:
            yield from self._close(pieces)


def _rows(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*rows))
    if columns:
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in PIECES.split(", ")])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, min_fill: float = MIN_FILL,
         end_id: int = END_ID) -> DataFrame:
    """Pack every document; ``ids`` holds each piece's token ids as little-endian 32-bit integers."""
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, filler = _encoder(tokenizer.value), Filler(TaskContext.get().partitionId(), capacity)
        plans: dict[int, list[int]] = {}
        for batch in tb.slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                tokens, start = len(ids) // 4, 0
                if tokens not in plans:
                    plans[tokens] = cut_lengths(tokens, capacity, min_fill)
                for length in plans[tokens]:
                    rows.extend(filler.add((doc_id, start, length, ids[4 * start: 4 * (start + length)], tokens)))
                    start += length
            yield from _rows(rows)
        yield from _rows(filler.finish())

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, input_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids in their place."""
    return pack(read_table(spark, input_dir, "documents"), tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
