"""Streaming jobs: files land in several steps, the job is stopped and restarted, and the
final tables must equal the batch results."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.operators import cells as C
from quarry.plans import cells_jobs, traffic_jobs
from quarry.streaming import cells_stream, index_stream, ratings_stream, traffic_stream
from tests import plain_rules as ref


def land(table: pa.Table, order: list[str], folder: str, pieces: int) -> list[list[str]]:
    """Split a table (sorted by ``order``) into ``pieces`` files; return them grouped into 2 landing waves."""
    t = table.sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    bounds = [n * i // pieces for i in range(pieces + 1)]
    paths = []
    for i in range(pieces):
        p = os.path.join(folder, f"part-{i:04d}.parquet")
        paths.append((p, t.slice(bounds[i], bounds[i + 1] - bounds[i])))
    half = pieces // 2
    return [paths[:half], paths[half:]]


def write_wave(wave):
    for p, t in wave:
        pq.write_table(t, p)


@pytest.fixture(autouse=True)
def merge_often(monkeypatch):
    monkeypatch.setattr(index_stream.changelog, "MERGE_EVERY", 2)


def test_traffic_streams_survive_restart(spark, odd_dir, tmp_root):
    src = f"{tmp_root}/landing"
    os.makedirs(src)
    waves = land(pq.read_table(f"{odd_dir}/flow_log.parquet"), ["arrived_at", "file_name"], src, 6)
    base = f"{tmp_root}/out"
    for wave in waves:
        write_wave(wave)
        traffic_stream.run_totals_stream(spark, src, f"{base}/totals", f"{base}/q", f"{base}/ckpt", 1)
        traffic_stream.run_hourly_stream(spark, src, f"{base}/hourly", f"{base}/hq", f"{base}/hckpt", 2)
    # A third run with nothing new changes nothing.
    traffic_stream.run_totals_stream(spark, src, f"{base}/totals", f"{base}/q", f"{base}/ckpt", 1)
    got = {r["phone"]: (r["upload"], r["download"], r["total"])
           for r in traffic_stream.read_totals(spark, f"{base}/totals").collect()}
    want = {r["phone"]: (r["upload"], r["download"], r["total"])
            for r in traffic_jobs.traffic_totals_checked(spark, odd_dir).collect()}
    assert got == want
    assert spark.read.parquet(f"{base}/q").count() == traffic_jobs.traffic_bad_lines(spark, odd_dir).count()
    # Hourly windows: valid event-time lines no more than 48 hours late.
    exp = {}
    for r in ref.rows(odd_dir, "flow_log"):
        phone, up, down, ev, _, reason = ref.traffic_parse(r["line"])
        if reason or ev is None or int(r["arrived_at"].timestamp() * 1000) - ev > 48 * 3600 * 1000:
            continue
        k = (phone, ev // 3600000 * 3600)
        e = exp.setdefault(k, [0, 0, 0])
        e[0] += up
        e[1] += down
        e[2] += 1
    got = {(r["phone"], int(r["window_start"].timestamp())): [r["upload"], r["download"], r["lines"]]
           for r in traffic_stream.read_hourly(spark, f"{base}/hourly").collect()}
    assert got == {k: v for k, v in exp.items()}


def test_rating_streams(spark, odd_dir, tmp_root):
    src = f"{tmp_root}/landing"
    os.makedirs(src)
    t = pq.read_table(f"{odd_dir}/t_rating.parquet")
    t = t.append_column("pos", pa.array(range(t.num_rows)))
    waves = land(t, ["pos"], src, 4)
    base = f"{tmp_root}/out"
    for wave in waves:
        write_wave([(p, x.drop(["pos"])) for p, x in wave])
        ratings_stream.run_running_avg(spark, src, f"{base}/avg", f"{base}/ckpt", 1)
        ratings_stream.run_daily(spark, src, f"{base}/daily", f"{base}/dckpt", 3)
    rows = [ref.parse_fields(r["line"], ref.RATING) for r in ref.rows(odd_dir, "t_rating")]
    per_movie, per_day = {}, {}
    for r in rows:
        if r["movie_id"] is None:
            continue
        per_movie.setdefault(r["movie_id"], []).append(r["rate"])
        if r["times"] is not None:
            per_day.setdefault((r["movie_id"], r["times"] // 86400), []).append(r["rate"])
    got = {r["movie_id"]: (r["rate_cnt"], r["avg_rate"])
           for r in ratings_stream.changelog.read_updates(spark, f"{base}/avg", ["movie_id"]).collect()}
    assert set(got) == set(per_movie)
    for m, rates in per_movie.items():
        assert got[m][0] == len(rates) and ref.close(got[m][1], ref.mean(rates))
    import datetime as dt
    got = {(r["movie_id"], (r["day"] - dt.date(1970, 1, 1)).days): (r["rate_cnt"], r["avg_rate"])
           for r in ratings_stream.changelog.read_updates(spark, f"{base}/daily", ["movie_id", "day"]).collect()}
    assert set(got) == set(per_day)
    for k, rates in per_day.items():
        assert got[k][0] == len(rates) and ref.close(got[k][1], ref.mean(rates))


def test_incremental_index(spark, odd_dir, tmp_root):
    src = f"{tmp_root}/landing"
    os.makedirs(src)
    waves = land(pq.read_table(f"{odd_dir}/corpus_files.parquet"), ["modified_at", "path"], src, 5)
    base = f"{tmp_root}/out"
    for wave in waves:
        write_wave(wave)
        index_stream.run_incremental_index(spark, src, f"{base}/index", f"{base}/ckpt", 2)
    got = {(r["term"], r["doc_id"]): r["tf"] for r in index_stream.read_index(spark, f"{base}/index").collect()}
    assert got == ref.term_frequency(ref.rows(odd_dir, "corpus_files"))
    snap = index_stream.changelog.compact_partials(spark, f"{base}/index", ["term", "doc_id"], ["tf"], f"{base}/snap")
    assert {(r["term"], r["doc_id"]): r["tf"] for r in snap.collect()} == got


@pytest.mark.parametrize("order", ["mutation_id", "version"])
def test_cell_stream_any_order(spark, odd_dir, tmp_root, order):
    src = f"{tmp_root}/landing"
    os.makedirs(src)
    waves = land(pq.read_table(f"{odd_dir}/cell_mutations.parquet"), [order, "mutation_id"], src, 6)
    fams = C.family_settings(spark.read.parquet(f"{odd_dir}/cell_families.parquet"))
    base = f"{tmp_root}/out"
    for wave in waves:
        write_wave(wave)
        cells_stream.run_cell_stream(spark, src, f"{base}/cells", f"{base}/q", f"{base}/ckpt", fams, 2, snapshot_every=2)
    got = {(r["row_key"], r["family"], r["qualifier"], r["version"]): r["value"]
           for r in cells_stream.read_cells(spark, f"{base}/cells", fams).collect()}
    want = {(r["row_key"], r["family"], r["qualifier"], r["version"]): r["value"]
            for r in cells_jobs.cells_apply_mutations(spark, odd_dir).collect()}
    assert got == want


def _log_line(ms, phone, up, down):
    return "\t".join([str(ms), phone, "mac", "1.1.1.1", "host.example", "", "1", "1", str(up), str(down)])


@pytest.mark.parametrize("per_batch", [1, 3])
def test_a_line_from_the_future_makes_no_other_line_late(spark, tmp_root, per_batch):
    day, future = 1_650_000_000_000, 4_070_908_800_000  # 2022 and 2099
    when = dt.datetime.fromtimestamp(day / 1000 + 60, dt.timezone.utc)
    lines = [[_log_line(future, "1", 1, 1)], [_log_line(day, "1", 2, 3)], [_log_line(day, "1", 5, 7)]]
    src, base = f"{tmp_root}/landing", f"{tmp_root}/out"
    os.makedirs(src)
    for i, text in enumerate(lines):  # the job restarts after every file
        pq.write_table(pa.table({"file_name": [f"f{i}"], "arrived_at": pa.array([when], pa.timestamp("us", "UTC")), "line": text}),
                       f"{src}/part-{i}.parquet")
        if per_batch == 1 or i == 2:
            traffic_stream.run_hourly_stream(spark, src, f"{base}/hourly", f"{base}/bad", f"{base}/ckpt", per_batch)
    got = {r["window_start"].year: (r["upload"], r["lines"]) for r in traffic_stream.read_hourly(spark, f"{base}/hourly").collect()}
    assert got == {2099: (1, 1), 2022: (7, 2)}


def test_running_sums_may_leave_the_range_that_the_total_keeps(spark, tmp_root):
    big = 2**62
    src, base = f"{tmp_root}/landing", f"{tmp_root}/out"
    os.makedirs(src)
    when = pa.array([dt.datetime(2022, 4, 1, tzinfo=dt.timezone.utc)], pa.timestamp("us", "UTC"))
    for i, up in enumerate([big, big, -big]):
        pq.write_table(pa.table({"file_name": [f"f{i}"], "arrived_at": when, "line": [_log_line(1, "1", up, 0)]}), f"{src}/part-{i}.parquet")
    traffic_stream.run_totals_stream(spark, src, f"{base}/totals", f"{base}/bad", f"{base}/ckpt", 1)
    assert traffic_stream.read_totals(spark, f"{base}/totals").first()["upload"] == big


def test_tables_are_merged_now_and_then(spark, tmp_root, monkeypatch):
    changelog = index_stream.changelog
    monkeypatch.setattr(changelog, "MERGE_EVERY", 3)
    sums, latest = f"{tmp_root}/sums", f"{tmp_root}/latest"
    frame = lambda rows: spark.createDataFrame(rows, "k string, n bigint")
    for i in [0, 1, 2, 2, 3, 4, 5, 5, 6]:  # two batches run again
        rows = frame([("a", i), (f"b{i % 2}", 10 * i)])
        changelog.write_batch(rows, sums, i, changelog.added(["k"], ["n"]))
        changelog.write_batch(rows, latest, i, changelog.newest(["k"]))
    read = lambda df: sorted((r["k"], r["n"]) for r in df.collect())
    assert read(changelog.read_partials(spark, sums, ["k"], ["n"])) == [("a", 21), ("b0", 120), ("b1", 90)]
    assert read(changelog.read_updates(spark, latest, ["k"])) == [("a", 6), ("b0", 60), ("b1", 50)]
    merged = spark.read.parquet(changelog.versioned.version_path(f"{sums}_merged", 6))
    assert read(merged) == [("a", 15), ("b0", 60), ("b1", 90)] and changelog.stored_rows(spark, sums).count() == 5


def test_tasks_that_sum_partials_grow_with_the_rows(spark, tmp_root, monkeypatch):
    changelog = index_stream.changelog
    monkeypatch.setattr(changelog, "TASK_ROWS", 10)
    for i in range(2):
        changelog.write_batch(spark.range(200).selectExpr("id AS k", "1L AS n"), f"{tmp_root}/sums", i)
    sums = changelog.read_partials(spark, f"{tmp_root}/sums", ["k"], ["n"])
    assert sums.rdd.getNumPartitions() >= 40
    assert sorted((r["k"], r["n"]) for r in sums.collect()) == [(k, 2) for k in range(200)]


def test_one_log_file_is_parsed_by_several_tasks(spark, tmp_root):
    # Made-up broken lines.
    lines = spark.range(100).selectExpr("'a.log' AS file_name", "timestamp'2020-01-01' AS arrived_at", "concat('broken ', id) AS line")
    lines.coalesce(1).write.parquet(f"{tmp_root}/logs")
    traffic_stream.run_hourly_stream(spark, f"{tmp_root}/logs", f"{tmp_root}/hourly", f"{tmp_root}/bad", f"{tmp_root}/ckpt")
    assert spark.read.parquet(f"{tmp_root}/bad").count() == 100
    assert len([f for f in os.listdir(f"{tmp_root}/bad/batch_id=0") if f.endswith(".parquet")]) > 1
