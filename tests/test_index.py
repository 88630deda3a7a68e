"""Index jobs against plain-Python statements of the tokenizing and counting rules."""

import math
import os
from collections import defaultdict

import pytest

from quarry.operators import index as I
from quarry.plans import index_jobs as J
from quarry.sources import corpus
from tests import plain_rules as ref


@pytest.fixture(scope="module")
def files(odd_dir):
    return ref.rows(odd_dir, "corpus_files")


def _docs(spark, rows):
    df = spark.createDataFrame([(p, c) for p, c in rows], "path string, content string")
    return corpus.documents(df)


def test_term_frequency_both_modes(spark, odd_dir, files):
    for mode, whole in ((I.LINE_MODE, False), (I.WHOLE_FILE_MODE, True)):
        want = ref.term_frequency(files, whole)
        got = {(r["term"], r["doc_id"]): r["tf"]
               for r in I.term_frequency(J.docs(spark, odd_dir), mode).collect()}
        assert got == want


def test_formatted_lines_and_sets(spark, odd_dir, files, tmp_root):
    tf = ref.term_frequency(files)
    postings = defaultdict(list)
    for (t, d), n in tf.items():
        postings[t].append((d, n))
    want = {t: '"%s":{%s}' % (t, ", ".join(f"({d},{n})" for d, n in sorted(p, key=lambda x: x[0].encode())))
            for t, p in postings.items()}
    out = f"{tmp_root}/index"
    J.write_formatted_index(J.corpus_files(spark, odd_dir), out, I.LINE_MODE)
    assert os.path.exists(f"{out}/_SUCCESS")
    text = spark.read.text(out, lineSep="\n").collect()
    assert sorted(r["value"] for r in text) == sorted(want.values())
    with pytest.raises(Exception):
        J.write_formatted_index(J.corpus_files(spark, odd_dir), out, I.LINE_MODE)
    sets = {r["term"]: r["doc_ids"] for r in J.inverted_index_docsets(spark, odd_dir).collect()}
    assert sets == {t: sorted((d for d, _ in p), key=str.encode) for t, p in postings.items()}
    nested = {r["term"]: [(x["doc_id"], x["tf"]) for x in r["postings"]]
              for r in J.inverted_index_nested(spark, odd_dir).collect()}
    assert nested == {t: sorted(p, key=lambda x: x[0].encode()) for t, p in postings.items()}


def test_golden_examples(spark):
    # The three-document example: postings in doc_id order.
    docs = _docs(spark, [("/c/1.txt", "it is what it is"), ("/c/2.txt", "what is it"), ("/c/3.txt", "it is a banana")])
    lines = sorted(r["line"] for r in I.format_postings(I.nested_postings(I.term_frequency(docs))).collect())
    assert lines == ['"a":{(3,1)}', '"banana":{(3,1)}', '"is":{(1,2), (2,1), (3,1)}', '"it":{(1,2), (2,1), (3,1)}',
                     '"what":{(1,1), (2,1)}']
    assert len("\n".join(lines) + "\n") == 105


def test_whitespace_rules(spark):
    docs = _docs(spark, [("/c/w.txt", "a  b \n\nc\r\n")])
    lines = {r["term"]: r["tf"] for r in I.term_frequency(docs, I.LINE_MODE).collect()}
    whole = {r["term"]: r["tf"] for r in I.term_frequency(docs, I.WHOLE_FILE_MODE).collect()}
    assert lines == {"a": 1, "b": 1, "c": 1, "": 2}
    assert whole == {"a": 1, "b": 1, "c\r": 1, "": 3}


def test_file_names(spark):
    docs = _docs(spark, [("/c/a.v1.txt", "x"), ("/c/a.v2.txt", "x"), ("/c/sub/n.txt", "y"), ("/c/x y+z.txt", "z"),
                         ("/c/_SUCCESS", "s"), ("/c/.a.crc", "c"), ("/c/empty.txt", "")])
    assert sorted(r["doc_id"] for r in docs.collect()) == ["a", "a", "n", "x y+z"]
    tf = {(r["term"], r["doc_id"]): r["tf"] for r in I.term_frequency(docs).collect()}
    assert tf[("x", "a")] == 2


def test_derived_queries(spark, odd_dir, files):
    tf = ref.term_frequency(files)
    docs = {d for _, d in tf} | {ref.doc_id_of(f["path"]) for f in files if ref.is_document(f["path"], f["content"])}
    df_ = defaultdict(int)
    cf = defaultdict(int)
    for (t, d), n in tf.items():
        df_[t] += 1
        cf[t] += n
    n_docs = len(docs)
    got = {(r["term"], r["doc_id"]): (r["tf"], r["df"], r["weight"]) for r in J.tfidf_weights(spark, odd_dir).collect()}
    assert set(got) == set(tf)
    for k, n in tf.items():
        assert got[k][:2] == (n, df_[k[0]]) and ref.close(got[k][2], n * math.log(n_docs / df_[k[0]]))
    top = J.top_terms_by_document_frequency(spark, odd_dir, 20).orderBy("rank").collect()
    want = sorted(df_, key=lambda t: (-df_[t], -cf[t], t.encode()))[:20]
    assert [r["term"] for r in top] == want and [r["rank"] for r in top] == list(range(1, 21))
    terms = want[:2]
    hits = {r["doc_id"]: r["hits"] for r in J.index_lookup_all_terms(spark, odd_dir, terms + [terms[0]]).collect()}
    expect = {d: sum(tf[(t, d)] for t in terms) for d in docs if all((t, d) in tf for t in terms)}
    assert hits == expect
    assert J.index_lookup_all_terms(spark, odd_dir, ["no-such-term-anywhere", terms[0]]).count() == 0
    total = sum(cf.values())
    heavy = {r["term"]: r["count_est"] for r in J.term_heavy_hitters_approx(spark, odd_dir, 0.001).collect()}
    for t, c in cf.items():
        if c > 0.001 * total:
            assert t in heavy and c - 0.0001 * total <= heavy[t] <= c
        if c < 0.9 * 0.001 * total:
            assert t not in heavy
    size = J.corpus_distinct_terms_approx(spark, odd_dir).first()
    assert size["documents"] == n_docs and size["tokens"] == total
    assert abs(size["terms_est"] - len(df_)) <= 0.05 * len(df_)


def test_corpus_stats_and_collisions(spark, odd_dir, files):
    per = defaultdict(lambda: [0, 0, 0, set()])
    paths = defaultdict(list)
    for f in files:
        if not ref.is_document(f["path"], f["content"]):
            continue
        d = ref.doc_id_of(f["path"])
        toks = ref.line_tokens(f["content"])
        p = per[d]
        p[0] += 1
        p[1] += len(ref.split_lines(f["content"]))
        p[2] += len(toks)
        p[3].update(toks)
        paths[d].append(f["path"])
    got = {r["doc_id"]: (r["files"], r["lines"], r["tokens"], r["terms"]) for r in J.corpus_stats(spark, odd_dir).collect()}
    assert got == {d: (a, b, c, len(s)) for d, (a, b, c, s) in per.items()}
    col = {r["doc_id"]: (r["files"], r["paths"]) for r in J.doc_id_collisions(spark, odd_dir).collect()}
    assert col == {d: (len(p), sorted(p, key=str.encode)) for d, p in paths.items() if len(p) >= 2}


def test_listing(spark, odd_dir, files):
    got = {r["path"]: (r["file_name"], r["doc_id"], r["bytes"]) for r in J.list_corpus_files(spark, odd_dir).collect()}
    assert got == {f["path"]: (f["path"].rsplit("/", 1)[-1], ref.doc_id_of(f["path"]), len(f["content"].encode()))
                   for f in files}


def test_index_plan_has_no_python(spark, odd_dir):
    plan = J.term_frequency(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_exchanges_do_not_grow_with_files(spark):
    def exchanges(n):
        docs = _docs(spark, [(f"/c/{i}.txt", f"w{i % 3} common") for i in range(n)])
        df = I.format_postings(I.nested_postings(I.term_frequency(docs)))
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    assert exchanges(3) == exchanges(40)


def test_tasks_that_count_terms_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(I, "TASK_TEXT", 100)
    docs = _docs(spark, [(f"/c/{i}.txt", f"w{i} common common") for i in range(200)])
    tf = I.term_frequency(docs)
    assert tf.rdd.getNumPartitions() >= 30
    assert {(r["term"], r["doc_id"], r["tf"]) for r in tf.collect()} == {
        x for i in range(200) for x in ((f"w{i}", str(i), 1), ("common", str(i), 2))}


@pytest.mark.parametrize("job", [J.inverted_index_nested, J.inverted_index_docsets])
def test_tasks_that_group_postings_grow_with_the_text(spark, monkeypatch, tmp_path, job):
    monkeypatch.setattr(I, "TASK_TEXT", 100)
    files = spark.range(200).selectExpr("concat('/c/', id, '.txt') AS path", "concat('w', id, ' common common') AS content")
    files.write.parquet(str(tmp_path / "corpus_files.parquet"))
    index = job(spark, str(tmp_path))
    assert index.rdd.getNumPartitions() >= 30
    found = {r[0]: [d if isinstance(d, str) else d["doc_id"] for d in r[1]] for r in index.collect()}
    assert found == {f"w{i}": [str(i)] for i in range(200)} | {"common": sorted(map(str, range(200)))}


def test_phrases_run_across_lines(spark):
    docs = _docs(spark, [("/c/a.txt", "xi xi\n\n xi  so\r\nxi"), ("/c/a.v2.txt", "so xi xi"), ("/c/b.txt", "so"), ("/c/d.txt", " \n")])
    got = {(r["phrase"], r["doc_id"]): r["hits"] for r in I.phrase_search(docs, ["xi xi", "xi so xi", "so", " so ", "xi xi xi xi xi", "none"]).collect()}
    assert got == {("xi xi", "a"): 3, ("xi so xi", "a"): 1, ("so", "a"): 2, ("so", "b"): 1, (" so ", "a"): 2, (" so ", "b"): 1}
    with pytest.raises(ValueError):
        I.phrase_search(docs, [" "])


def test_ranked_search_ignores_term_order(spark):
    docs = _docs(spark, [(f"/c/{n}.txt", text) for n, text in [("a", "sun sun moon"), ("b", "sun"), ("c", "moon tide tide tide"), ("e", "x")]])
    rows = I.ranked_search(docs, ["sun moon", "moon sun sun", "nothing"], k=2).collect()
    found = {q: [(r["rank"], r["doc_id"], r["score"]) for r in sorted(rows, key=lambda r: r["rank"]) if r["query"] == q]
             for q in ("sun moon", "moon sun sun", "nothing")}
    assert found["sun moon"] == found["moon sun sun"] and [r[:2] for r in found["sun moon"]] == [(1, "a"), (2, "b")]
    assert found["nothing"] == []
