"""Fill-in-the-middle examples against regular expressions, on made-up texts with odd characters."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import infill

UNITS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+", "word": r"[^\s]*\s|[^\s]+"}


def _texts():
    r = np.random.default_rng(4)
    made = ["".join(r.choice(list("ab.!? \n\té€𝄞"), int(n))) for n in r.integers(1, 60, 150)]
    return [None, "", "\n", "no break", "last\n", "a<P>b\nc", "<\nS>x", "é" * 5000 + "\n𝄞", "\n" * 700, *made, *made[:3]]


@pytest.mark.parametrize("unit", UNITS)
def test_examples_restore_their_texts(spark, unit):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, form string, n int")
    examples = infill.infill_examples(docs, unit).withColumn("back", infill.restored(F.col("output"), F.col("form")))
    forms = set()
    for r in examples.collect():
        text = texts[r["doc_id"]] or ""
        pieces = re.findall(UNITS[unit], text)
        assert r["back"] == text and r["n"] == len(pieces)
        forms.add(r["form"])
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_chars"] is None and (not text or "<P>" in text)
            continue
        ends = np.cumsum([0, *map(len, pieces)]).tolist()
        first, second = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        assert first in ends and second in ends
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        assert r["output"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r["form"] == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}


def test_every_cut_can_be_reached():
    text = "one\ntwo\n\nfour"
    ends = [0, 4, 8, 9, 13]
    for a in range(5):
        for b in range(5):
            n, first, second = infill.cut_places(pa.array(["x\n", text]), np.array([0, a]), np.array([0, b]))
            assert (n[1], first[1], second[1]) == (4, ends[min(a, b)], ends[max(a, b)])


def test_ranks_of_the_wavelet_matrix():
    symbols = np.random.default_rng(0).integers(0, 8, 1000).astype(np.uint8)
    matrix, places = infill.WaveletMatrix(symbols, 3), np.arange(1001)
    for s in range(8):
        assert matrix.rank(s, places).tolist() == [0, *np.cumsum(symbols == s)]


def test_share_of_cut_documents_and_empty_tables(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\n").alias("text"))
    counts = {r["form"]: r["count"] for r in infill.infill_examples(docs, percent=50, suffix_first=0).groupBy("form").count().collect()}
    assert counts.keys() == {"plain", "psm"} and 150 < counts["psm"] < 250
    assert infill.infill_examples(docs.where("doc_id < 0")).count() == 0
    no_id = docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint"))
    assert infill.infill_examples(no_id).first()["n"] == 2
