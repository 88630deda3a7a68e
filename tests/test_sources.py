"""Readers of real text folders: round trips through files written by the test."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import index as I
from quarry.operators import traffic as T
from quarry.operators.file_copy import copy_tree
from quarry.plans import index_jobs, ratings_jobs
from quarry.sources import corpus, delimited, file_tree
from quarry.sources.traffic_log import parse_lines, read_log_files


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_log_folder(spark, tmp_root):
    # Made-up log lines: one phone with a trailing space, one bad line.
    _write(f"{tmp_root}/logs/a/gw1-2022030101.log", b"1\t0900 \tx\tx\tx\tx\tx\tx\t5\t7\n1\t0900\tx\tx\tx\tx\tx\tx\t1\t1\n")
    _write(f"{tmp_root}/logs/gw2-2022030102.log", b"1\t0900\tx\tx\tx\tx\tx\tx\t2\t2\n\n")
    parsed = parse_lines(read_log_files(spark, f"{tmp_root}/logs"))
    got = {r["phone"]: r["total"] for r in T.phone_totals(T.valid_only(parsed)).collect()}
    assert got == {"0900 ": 12, "0900": 6}
    assert [r["reason"] for r in T.bad_lines(parsed).collect()] == ["too_few_fields"]
    assert {r["file_name"] for r in parsed.collect()} == {"gw1-2022030101.log", "gw2-2022030102.log"}


def test_text_corpus_folder(spark, tmp_root):
    _write(f"{tmp_root}/c/1.txt", b"it is what it is")
    _write(f"{tmp_root}/c/sub/2.txt", b"what is it\n")
    _write(f"{tmp_root}/c/_SUCCESS", b"")
    _write(f"{tmp_root}/c/.1.txt.crc", b"xx")
    files = corpus.read_whole_files(spark, f"{tmp_root}/c")
    tf = {(r["term"], r["doc_id"]): r["tf"] for r in I.term_frequency(corpus.documents(files)).collect()}
    assert tf == {("it", "1"): 2, ("is", "1"): 2, ("what", "1"): 1, ("what", "2"): 1, ("is", "2"): 1, ("it", "2"): 1}
    lines = corpus.read_file_lines(spark, f"{tmp_root}/c").withColumn("doc_id", F.substring_index(
        F.substring_index("path", "/", -1), ".", 1))
    assert {(r["term"], r["doc_id"]): r["tf"] for r in I.term_frequency_from_lines(lines).collect()} == tf
    listed = {os.path.basename(r["path"]): r["bytes"] for r in file_tree.list_tree(spark, f"{tmp_root}/c").collect()}
    assert listed == {"1.txt": 16, "2.txt": 11, "_SUCCESS": 0, ".1.txt.crc": 2}
    both = corpus.union_corpora(files, files)
    assert both.count() == 2 * files.count()


def test_text_tables_in_place(spark, tmp_root):
    # Made-up users with a quote, a NULL mark, an age out of range and too many or too few fields.
    lines = "1::F::25::4::01234\n2::\"::300::::98765\n3::\\N::+7::1::00001::more\n4\n"
    _write(f"{tmp_root}/users/part-0", lines.encode())
    columns = ratings_jobs.register_rating_tables(spark, {"t_user": f"{tmp_root}/users"}, "text_db").collect()
    assert [tuple(r)[1:4] for r in columns] == [(1, "user_id", "bigint"), (2, "sex", "char(1)"), (3, "age", "tinyint"),
                                                (4, "occupation", "tinyint"), (5, "zipcode", "char(5)")]
    assert [r["comment"] for r in columns] == ["用户 id", "性别", "年龄", "职业", "邮编"]
    assert [tuple(r) for r in spark.table("text_db.t_user").orderBy("user_id").collect()] == [
        (1, "F", 25, 4, "01234"), (2, '"', None, None, "98765"), (3, None, 7, 1, "00001"), (4, None, None, None, None)]
    spark.sql("DROP TABLE text_db.t_user")
    with open(f"{tmp_root}/users/part-0", "rb") as f:
        assert f.read() == lines.encode()


def test_inventory_and_copy_of_a_folder(spark, tmp_root):
    files = {"a b+c%20.v1.txt": b"x", "sub/.hidden": b"h", "sub/deep/_SUCCESS": b"", "sub/deep/\u00e9": b"\xff\x00", "empty.md": b""}
    for path, data in files.items():
        _write(f"{tmp_root}/tree/{path}", data)
    os.makedirs(f"{tmp_root}/tree/no files")
    got = {r["path"]: (r["doc_id"], r["bytes"], r["status"]) for r in index_jobs.folder_inventory(spark, f"{tmp_root}/tree").collect()}
    assert got == {"a b+c%20.v1.txt": ("a b+c%20", 1, "indexed"), "sub/.hidden": ("", 1, "hidden"),
                   "sub/deep/_SUCCESS": ("_SUCCESS", 0, "hidden"), "sub/deep/\u00e9": ("\u00e9", 2, "indexed"),
                   "empty.md": ("empty", 0, "empty")}
    copied = copy_tree(spark, f"file:{tmp_root}/tree", f"{tmp_root}/copy").collect()
    assert {r["path"]: r["bytes"] for r in copied} == {path: len(data) for path, data in files.items()}
    for path, data in files.items():
        with open(f"{tmp_root}/copy/{path}", "rb") as f:
            assert f.read() == data
    with pytest.raises(FileExistsError):
        copy_tree(spark, f"{tmp_root}/tree", f"{tmp_root}/copy")


def test_index_text_folder(spark, tmp_root):
    from quarry.plans.index_jobs import index_text_folder

    _write(f"{tmp_root}/c/north.txt", b"snow on pine\npine and snow and pine\r\n")
    _write(f"{tmp_root}/c/south.txt", b"sand and palm")
    _write(f"{tmp_root}/c/deep/east.txt", b"pine")
    got = sorted(r["value"] for r in index_text_folder(spark, f"{tmp_root}/c", f"{tmp_root}/out").collect())
    assert got == sorted(['"and":{(north,2), (south,1)}', '"on":{(north,1)}', '"palm":{(south,1)}',
                          '"pine":{(east,1), (north,3)}', '"sand":{(south,1)}', '"snow":{(north,2)}'])
    whole = sorted(r["value"] for r in index_text_folder(spark, f"{tmp_root}/c", f"{tmp_root}/out2", "whole_file")
                   .collect())
    assert '"pine":{(east,1), (north,2)}' in whole and '"pine\r":{(north,1)}' in whole
    assert os.path.exists(f"{tmp_root}/out/_SUCCESS")


def test_files_keep_their_names(spark, tmp_root):
    import os
    names = ["gw 1.txt", "a+b%20c.txt", "été.txt"]
    os.makedirs(f"{tmp_root}/names")
    for name in names:
        with open(f"{tmp_root}/names/{name}", "w") as f:
            f.write("word")
    found = corpus.read_whole_files(spark, f"{tmp_root}/names").select("path").collect()
    assert sorted(r["path"].rsplit("/", 1)[1] for r in found) == sorted(names)
    assert {r["file_name"] for r in read_log_files(spark, f"{tmp_root}/names").collect()} == set(names)
