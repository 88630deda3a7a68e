"""Cell table operators against a dictionary model of the rules."""

import os
import random
from collections import defaultdict

import pytest

from quarry.operators import cells as C
from quarry.plans import cells_jobs as J
from quarry.sources import cell_store as store
from tests import plain_rules as ref


def model(log, families):
    """Stored versions after applying the whole log, by the stated rules."""
    fams = {f["family"]: f["max_versions"] for f in families}
    versions = defaultdict(dict)
    deleted = {}
    for m in log:
        if m["op"] == "put":
            if None in (m["row_key"], m["version"], m["family"], m["qualifier"], m["value"]) or m["family"] not in fams:
                continue
            cell = (m["row_key"], m["family"], m["qualifier"])
            old = versions[cell].get(m["version"])
            if old is None or m["value"].encode() > old.encode():
                versions[cell][m["version"]] = m["value"]
        elif m["op"] == "delete_row" and m["row_key"] is not None and m["version"] is not None:
            deleted[m["row_key"]] = max(deleted.get(m["row_key"], m["version"]), m["version"])
    out = {}
    for cell, vs in versions.items():
        keep = sorted((v for v in vs if v > deleted.get(cell[0], -(2 ** 63) - 1)), reverse=True)[:fams[cell[1]]]
        for v in keep:
            out[(*cell, v)] = vs[v]
    return out


@pytest.fixture(scope="module")
def data(odd_dir):
    return ref.rows(odd_dir, "cell_mutations"), ref.rows(odd_dir, "cell_families")


def _stored(df):
    return {(r["row_key"], r["family"], r["qualifier"], r["version"]): r["value"] for r in df.collect()}


def _newest(stored):
    best = {}
    for (rk, f, q, v), val in stored.items():
        if (rk, f, q) not in best or v > best[(rk, f, q)][0]:
            best[(rk, f, q)] = (v, val)
    return best


def test_apply_and_invalid(spark, odd_dir, data):
    log, fams = data
    want = model(log, fams)
    assert _stored(J.cells_apply_mutations(spark, odd_dir)) == want
    names = {f["family"] for f in fams}
    reasons = {}
    for m in log:
        if m["op"] not in ("put", "delete_row"):
            reasons[m["mutation_id"]] = "bad_op"
        elif m["row_key"] is None or m["version"] is None or (
                m["op"] == "put" and None in (m["family"], m["qualifier"], m["value"])):
            reasons[m["mutation_id"]] = "null_field"
        elif m["op"] == "put" and m["family"] not in names:
            reasons[m["mutation_id"]] = "undeclared_family"
    got = {r["mutation_id"]: r["reason"] for r in J.cells_invalid_mutations(spark, odd_dir).collect()}
    assert got == reasons


def test_scan_get_rows_format(spark, odd_dir, data):
    log, fams = data
    newest = _newest(model(log, fams))
    scan = J.cells_scan(spark, odd_dir).collect()
    assert [(r["row_key"], r["family"], r["qualifier"]) for r in scan] == sorted(
        newest, key=lambda k: tuple(x.encode() for x in k))
    assert {(r["row_key"], r["family"], r["qualifier"]): (r["version"], r["value"]) for r in scan} == newest
    got = {(r["row_key"], r["family"], r["qualifier"]): r["value"] for r in J.cells_get(spark, odd_dir).collect()}
    assert got == {k: v for k, (_, v) in newest.items() if k[0] == "demo_student"}
    rows = {r["row_key"]: r for r in J.cells_rows(spark, odd_dir).collect()}
    assert set(rows) == {k[0] for k in newest}
    for (rk, f, q), (_, v) in newest.items():
        assert rows[rk][f][q] == v
    for r in rows.values():
        for f in fams:
            assert r[f["family"]] is not None
    labels = C.DEFAULT_LABELS
    for r in J.cells_format(spark, odd_dir).collect():
        v = newest[(r["row_key"], r["family"], r["qualifier"])][1]
        assert r["line"] == (f"{labels[0]}{r['row_key']}\t{labels[1]}{r['family']}\t{labels[2]}{r['qualifier']}"
                             f"\t{labels[3]}{v}")


def test_delete_drop_and_versions(spark, odd_dir, data):
    log, fams = data
    want = model(log, fams)
    assert _stored(J.cells_delete_rows(spark, odd_dir)) == {k: v for k, v in want.items() if k[0] != "demo_student"}
    dropped = {(r["row_key"], r["family"], r["qualifier"]): (r["version"], r["value"])
               for r in J.cells_drop_family(spark, odd_dir, "notes").collect()}
    assert dropped == {k: v for k, v in _newest(want).items() if k[1] != "notes"}
    all_info = [dict(f, max_versions=C.ALL_VERSIONS) if f["family"] == "info" else f for f in fams]
    want_info = {k: v for k, v in model(log, all_info).items() if k[1] == "info"}
    assert _stored(J.cells_set_max_versions(spark, odd_dir)) == want_info
    only_puts = [m for m in log if m["op"] == "put"]
    assert _stored(J.cells_put(spark, odd_dir)) == model(only_puts, fams)


def test_catalog_operations(spark, odd_dir, data, tmp_root):
    _, fams = data
    created = {(r["family"], r["max_versions"], r["compression"]) for r in J.cells_create_table(spark, odd_dir).collect()}
    assert created == {(f["family"], f["max_versions"], f["compression"]) for f in fams}
    added = J.cells_add_family(spark, odd_dir).collect()
    assert ("history", C.ALL_VERSIONS, "GZ") in {(r["family"], r["max_versions"], r["compression"]) for r in added}
    name = "quarry_cells.cells_add_family"
    with pytest.raises(store.FamilyError):
        store.add_family(spark, name, C.Family("history", 1, "GZ"))
    with pytest.raises(store.TableMissing):
        store.add_family(spark, "quarry_cells.no_such_table", C.Family("x", 1, "GZ"))
    with pytest.raises(store.FamilyError):
        store.set_max_versions(spark, name, "no_such_family", 2)
    J.cells_drop_table(spark, odd_dir)
    with pytest.raises(store.TableMissing):
        store.drop_table(spark, "quarry_cells.cells_drop_table")


def test_lifecycle(spark, odd_dir, data):
    log, fams = data
    newest = _newest(model(log, fams))
    got = defaultdict(dict)
    for r in J.cells_lifecycle(spark, odd_dir).collect():
        got[r["phase"]][(r["row_key"], r["family"], r["qualifier"])] = r["value"]
    assert got["scan"] == {k: v for k, (_, v) in newest.items()}
    assert got["get"] == {k: v for k, (_, v) in newest.items() if k[0] == "demo_student"}
    assert got["scan_after_delete"] == {k: v for k, (_, v) in newest.items() if k[0] != "demo_student"}
    assert not spark.catalog.tableExists("quarry_cells.cells_lifecycle")


LOG = "mutation_id bigint, op string, row_key string, family string, qualifier string, value string, version bigint"


def test_a_library_catalogue(spark):
    # Made-up loans and shelf marks: a late correction, a withdrawn book and a book that returns.
    rows = [("put", "book-7", "shelf", "room", "east", 40), ("put", "book-3", "loans", "borrower", "Ada", 10),
            ("put", "book-3", "loans", "borrower", "Bo", 30), ("put", "book-3", "shelf", "room", "west", 5),
            ("delete_row", "book-7", None, None, None, 45), ("put", "book-3", "loans", "borrower", "Cy", 20),
            ("put", "book-7", "shelf", "room", "cellar", 50), ("put", "book-9", "loans", "due", "", 1)]
    log = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], LOG)
    fams = [C.Family("shelf", 1, "GZ"), C.Family("loans", 2, "SNAPPY")]
    stored, _ = C.apply_mutations(log, fams)
    assert sorted(r["value"] for r in stored.collect()) == ["", "Bo", "Cy", "cellar", "west"]
    by_book = {r["row_key"]: (r["shelf"], r["loans"]) for r in C.logical_rows(C.scan(stored), ["shelf", "loans"]).collect()}
    assert by_book == {"book-3": ({"room": "west"}, {"borrower": "Bo"}), "book-7": ({"room": "cellar"}, {}), "book-9": ({}, {"due": ""})}
    changes = {(r["row_key"], r["qualifier"]): (r["change"], r["old_value"], r["new_value"])
               for r in C.changes_between(log, fams, 25, 47).collect()}
    assert changes == {("book-3", "borrower"): ("changed", "Cy", "Bo")}
    changes = {(r["row_key"], r["qualifier"]): (r["change"], r["old_value"], r["new_value"])
               for r in C.changes_between(log, fams, 42, 46).collect()}
    assert changes == {("book-7", "room"): ("removed", "east", None)}


def test_changes_cost_what_they_change(spark):
    # Made-up cells with three versions each.
    fams = [C.Family("info", 3, "SNAPPY"), C.Family("it's", 3, "GZ")]
    name = J.new_table(spark, "change_test", fams)
    J.load_log(spark, name, spark.createDataFrame(
        [(i, "put", f"r{i % 50}", fams[i % 2].family, "q", f"v{i}", i) for i in range(150)], LOG))
    root = store.root(spark, name)
    times = {f: os.stat(f).st_mtime_ns for f in _files(root)}
    assert times
    J.load_log(spark, name, spark.createDataFrame([(900, "put", "r3", "it's", "q", "new", 900)], LOG))
    store.delete_rows(spark, name, ["r4", "absent"])
    assert times.items() <= {f: os.stat(f).st_mtime_ns for f in _files(root)}.items()
    want = {(f"r{i % 50}", i): f"v{i}" for i in range(150) if i % 50 != 4} | {("r3", 900): "new"}
    del want["r3", 3]  # a fourth version of the cell
    held = lambda: {(r["row_key"], r["version"]): r["value"] for r in store.cells(spark, name).collect()}
    assert held() == want
    store.set_max_versions(spark, name, "info", 1)
    want = {k: v for k, v in want.items() if k[1] >= 100 or k[1] % 2}
    assert held() == want
    store.compact(spark, name)
    assert held() == want
    J.load_log(spark, name, spark.createDataFrame([(901, "put", "r4", "info", "q", "back", 1)], LOG))
    assert held() == want | {("r4", 1): "back"}


def test_merged_changes_are_written_now_and_then(spark, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_EVERY", 3)
    # Made-up counter that is overwritten again and again.
    name = J.new_table(spark, "compact_test", [C.Family("n", 2, "SNAPPY")])
    for i in range(7):
        J.load_log(spark, name, spark.createDataFrame([(i, "put", "r", "n", "q", str(i), i)], LOG))
    assert sorted(r["value"] for r in store.cells(spark, name).collect()) == ["5", "6"]
    assert int(store._props(spark, name)[store.PROP_BASE]) > 3


def test_put_reports_rejected(spark, tmp_root):
    # Made-up puts: one to a declared family, one to an undeclared family, one with a NULL value.
    log = spark.createDataFrame(
        [(1, "put", "r1", "info", "name", "a", 1), (2, "put", "r1", "Info", "name", "b", 2),
         (3, "put", "r2", "info", "name", None, 3)],
        "mutation_id bigint, op string, row_key string, family string, qualifier string, value string, version bigint")
    name = J.new_table(spark, "put_test", [C.Family("info", 1, "SNAPPY")])
    stored = J.put_cells(spark, name, log, f"{tmp_root}/rejected")
    assert [(r["row_key"], r["value"]) for r in stored.collect()] == [("r1", "a")]
    assert {(r["mutation_id"], r["reason"]) for r in spark.read.parquet(f"{tmp_root}/rejected").collect()} == {
        (2, "undeclared_family"), (3, "null_field")}
    name = J.new_table(spark, "put_test_strict", [C.Family("info", 1, "SNAPPY")])
    with pytest.raises(J.RejectedPuts):
        J.put_cells(spark, name, log, f"{tmp_root}/rejected2", strict=True)
    assert store.cells(spark, name).count() == 1


def test_keys_as_dataframe(spark):
    # Made-up cells: three rows, keys given as a DataFrame with a repeated and an absent key.
    log = spark.createDataFrame(
        [(i, "put", k, "info", "q", f"v{i}", i) for i, k in enumerate(["a", "b", "c"])],
        "mutation_id bigint, op string, row_key string, family string, qualifier string, value string, version bigint")
    stored, _ = C.apply_mutations(log, [C.Family("info", 1, "SNAPPY")])
    keys = spark.createDataFrame([("a",), ("a",), ("zz",)], "k string")
    assert [r["row_key"] for r in C.get(stored, keys).collect()] == ["a"]
    assert sorted(r["row_key"] for r in C.delete_rows(stored, keys).collect()) == ["b", "c"]
    assert C.get(stored, []).count() == 0


def test_get_range(spark):
    # Made-up cells on four row keys.
    log = spark.createDataFrame(
        [(i, "put", k, "info", "q", f"v{i}", i) for i, k in enumerate(["a1", "b1", "b2", "c1"])],
        "mutation_id bigint, op string, row_key string, family string, qualifier string, value string, version bigint")
    stored, _ = C.apply_mutations(log, [C.Family("info", 1, "SNAPPY")])
    assert sorted(r["row_key"] for r in C.get_range(stored, "b", "c").collect()) == ["b1", "b2"]
    assert sorted(r["row_key"] for r in C.get_range(stored, None, "b1").collect()) == ["a1"]
    assert sorted(r["row_key"] for r in C.get_range(stored, "b2").collect()) == ["b2", "c1"]


def _files(root):
    root = root.removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names}


def test_deleted_rows_take_later_puts_and_dropped_families_leave_other_files(spark):
    # Made-up log: a row delete at version 9, then puts of older versions after the row was removed.
    schema = "mutation_id bigint, op string, row_key string, family string, qualifier string, value string, version bigint"
    fams = [C.Family("info", 1, "SNAPPY"), C.Family("notes", 1, "GZ")]
    name = J.new_table(spark, "delete_test", fams)
    J.load_log(spark, name, spark.createDataFrame([(1, "delete_row", "r", None, None, None, 9), (2, "put", "r", "info", "q", "a", 10),
                                                   (3, "put", "s", "notes", "q", "b", 1)], schema))
    store.delete_rows(spark, name, ["r"])
    assert [r["row_key"] for r in store.cells(spark, name).collect()] == ["s"]
    J.load_log(spark, name, spark.createDataFrame([(4, "put", "r", "info", "q", "later", 5)], schema))
    assert {(r["row_key"], r["value"]) for r in store.cells(spark, name).collect()} == {("r", "later"), ("s", "b")}
    root = store.root(spark, name)
    before = _files(root)
    store.drop_family(spark, name, "notes")
    assert _files(root) == before and [r["row_key"] for r in store.cells(spark, name).collect()] == ["r"]
    store.add_family(spark, name, C.Family("notes", 1, "GZ"))
    J.load_log(spark, name, spark.createDataFrame([(5, "put", "t", "info", "q", "c", 1)], schema))
    assert sorted(r["row_key"] for r in store.cells(spark, name).collect()) == ["r", "t"]
    store.create_table(spark, name, fams, J.work_dir(spark, "delete_test"))
    assert not os.path.exists(root.removeprefix("file:")) and store.cells(spark, name).count() == 0


def test_history_gives_the_table_at_every_time(spark):
    # Made-up log over several hours: one row has most puts; values repeat, deletes fall on and between versions.
    r = random.Random(4)
    times = [h * 3_600_000 + m for h in range(6) for m in (0, 1, 2, 3_599_999)]
    log = [{"op": "put", "row_key": r.choice(["busy", "busy", "r1", "r2"]), "family": r.choice(["info", "notes", "none"]),
            "qualifier": r.choice("ab"), "value": r.choice(["", "x", "y", None]), "version": r.choice(times)} for _ in range(250)]
    log += [{"op": "delete_row", "row_key": r.choice(["busy", "r1", "r9"]), "family": None, "qualifier": None, "value": None,
             "version": r.choice(times)} for _ in range(12)]
    families = [{"family": "info", "max_versions": 1}, {"family": "notes", "max_versions": 3}]
    df = spark.createDataFrame([(i, *m.values()) for i, m in enumerate(log)],
                               "mutation_id bigint, op string, row_key string, family string, qualifier string, value string, version bigint")
    rows = C.history(df, [C.Family(f["family"], f["max_versions"], "SNAPPY") for f in families]).collect()
    for t in [-1, *times, times[-1] + 1]:
        newest = _newest(model([m for m in log if m["version"] <= t], families))
        want = {cell: value for cell, (_, value) in newest.items()}
        at = [((x["row_key"], x["family"], x["qualifier"]), x["value"]) for x in rows
              if x["valid_from"] <= t and (x["valid_to"] is None or x["valid_to"] > t)]
        assert dict(at) == want and len(at) == len(want)
    # Periods are as long as they can be: none starts where one with the same value ends.
    ends = {(x["row_key"], x["family"], x["qualifier"], x["value"], x["valid_to"]) for x in rows}
    assert not any((x["row_key"], x["family"], x["qualifier"], x["value"], x["valid_from"]) in ends for x in rows)
