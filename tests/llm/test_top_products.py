"""The three-phase top-k search against sorting all scores, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import top_products

SCHEMA = "vec_id bigint, embedding array<double>, rank string"


def _plain(rows, k):
    """Ranked scores of all usable vectors by the stated rules."""
    usable = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            usable.setdefault(i, []).append([int(np.floor(1024 * x)) for x in v])
    out = set()
    for q in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q][0], v)), i) for i, vs in usable.items() if i != q for v in vs)
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


def _found(df, k):
    return {tuple(r) for r in top_products.top_products(df, F.col("vec_id") % 10 == 0, k).collect()}


@pytest.mark.parametrize("queries", [1024, 3])
@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_equals_sorting_all_scores(spark, monkeypatch, queries, scale):
    monkeypatch.setattr(top_products, "QUERIES", queries)
    monkeypatch.setattr(top_products, "_ROWS", 50)
    r = np.random.default_rng(1)
    rows = [(i, (scale * r.normal(size=6)).tolist(), "clash") for i in range(200)]
    rows += [(i, rows[7][1], "tie") for i in range(200, 215)]  # as good as each other
    rows += [(300, None, ""), (301, [1.0, None], ""), (302, [float("nan")] * 6, ""), (310, [float("inf")] * 6, ""), (303, [1.0], ""),
             (320, [], ""), (None, [1.0] * 6, ""), (55, rows[55][1], "repeated")]
    assert _found(spark.createDataFrame(rows, SCHEMA).repartition(5), 4) == _plain(rows, 4)


def test_few_candidates_and_none(spark):
    rows = [(0, [1.0, -2.0], ""), (1, [-3.0, 0.5], ""), (2, [0.1, 0.1], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _found(df, 10) == _plain(rows, 10) and len(_plain(rows, 10)) == 2
    assert _found(df.where("vec_id = 0"), 10) == _found(df.where("vec_id = 1"), 10) == _found(df.where("vec_id > 9"), 10) == set()


def test_scores_beyond_double_precision(spark):
    rows = [(i, [2.0**18 + i / 1024, 2.0**18 - i / 1024], "") for i in range(12)]
    assert _found(spark.createDataFrame(rows, SCHEMA), 10) == _plain(rows, 10)
