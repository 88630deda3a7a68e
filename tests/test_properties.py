"""Property tests: random inputs checked against the plain-Python rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.text import line_tokens, whole_file_tokens
from quarry.operators import cells as C
from quarry.sources.traffic_log import parse_lines
from tests import plain_rules as ref
from tests.test_cells import model

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.text(alphabet=st.sampled_from(["a", "b", " ", "\n", "\r", "\t", "é", "字", "."]), max_size=40)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=6))
def test_tokens_follow_java_split(spark, contents):
    df = spark.createDataFrame([(c,) for c in contents], "content string")
    got = df.select(line_tokens("content").alias("l"), whole_file_tokens("content").alias("w")).collect()
    for c, r in zip(contents, got):
        assert r["l"] == ref.line_tokens(c)
        assert r["w"] == ref.java_tokens(c.replace("\n", " "))


fields = st.text(alphabet=st.sampled_from(["1", "2", "-", "+", " ", "x", "٣", "\r"]), max_size=4)


@SETTINGS
@given(st.lists(st.lists(fields, min_size=0, max_size=12), min_size=1, max_size=8))
def test_traffic_parse_matches_rules(spark, rows):
    lines = ["\t".join(r) for r in rows]
    df = spark.createDataFrame([("f", None, line) for line in lines], "file_name string, arrived_at timestamp, line string")
    got = parse_lines(df).collect()
    for line, r in zip(lines, got):
        phone, up, down, _, _, reason = ref.traffic_parse(line)
        assert r["reason"] == reason
        if reason is None:
            assert (r["phone"], r["upload"], r["download"]) == (phone, up, down)


mutation = st.tuples(
    st.sampled_from(["put", "put", "put", "delete_row", "Put"]),
    st.sampled_from(["k1", "k2", "k3"]),
    st.sampled_from(["f1", "f2", "F1"]),
    st.sampled_from(["q1", "q2"]),
    st.sampled_from(["a", "b", "c", None]),
    st.integers(min_value=0, max_value=6),
)


@SETTINGS
@given(st.lists(mutation, min_size=1, max_size=25), st.integers(min_value=1, max_value=3))
def test_random_mutations_match_model(spark, muts, keep):
    log = [dict(mutation_id=i, op=op, row_key=k, family=(f if op != "delete_row" else None),
                qualifier=(q if op != "delete_row" else None), value=(v if op != "delete_row" else None), version=ver)
           for i, (op, k, f, q, v, ver) in enumerate(muts)]
    fams = [dict(family="f1", max_versions=keep, compression="SNAPPY"),
            dict(family="f2", max_versions=C.ALL_VERSIONS, compression="GZ")]
    df = spark.createDataFrame(log, "mutation_id bigint, op string, row_key string, family string, "
                                    "qualifier string, value string, version bigint")
    stored, _ = C.apply_mutations(df, [C.Family(**f) for f in fams])
    got = {(r["row_key"], r["family"], r["qualifier"], r["version"]): r["value"] for r in stored.collect()}
    assert got == model(log, fams)
    # Applying the log in two halves, in either order, gives the same table.
    half = len(log) // 2
    a = spark.createDataFrame(log[:half] or [], df.schema)
    b = spark.createDataFrame(log[half:], df.schema)
    s1, m1 = C.apply_mutations(b, [C.Family(**f) for f in fams])
    s2, _ = C.apply_mutations(a, [C.Family(**f) for f in fams], s1, m1)
    assert {(r["row_key"], r["family"], r["qualifier"], r["version"]): r["value"] for r in s2.collect()} == got
    s3, _ = C.settle(*[x.unionByName(y) for x, y in zip(C.apply_mutations(a, [C.Family(**f) for f in fams]), (s1, m1))],
                     [C.Family(**f) for f in fams])
    assert {(r["row_key"], r["family"], r["qualifier"], r["version"]): r["value"] for r in s3.collect()} == got
