"""Traffic jobs against plain-Python statements of the rules, on the odd and sf0.01 tables."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import traffic as T
from quarry.plans import traffic_jobs as J
from quarry.sources.traffic_log import parse_lines
from tests import plain_rules as ref

DIRS = ["odd_dir", "sf_dir"]


def _expected(folder):
    out = []
    for r in ref.rows(folder, "flow_log"):
        phone, up, down, ev, cat, reason = ref.traffic_parse(r["line"])
        out.append(dict(r, phone=phone, up=up, down=down, ev=ev, cat=cat, reason=reason))
    return out


@pytest.mark.parametrize("which", DIRS)
def test_checked_totals_and_bad_lines(spark, request, which, tmp_root):
    folder = request.getfixturevalue(which)
    exp = _expected(folder)
    totals = defaultdict(lambda: [0, 0])
    for e in exp:
        if e["reason"] is None:
            totals[e["phone"]][0] += e["up"]
            totals[e["phone"]][1] += e["down"]
    want = {p: (u, d, u + d) for p, (u, d) in totals.items()}
    got_df = J.checked_totals(J.flow_log(spark, folder), f"{tmp_root}/t", f"{tmp_root}/q")
    got = {r["phone"]: (r["upload"], r["download"], r["total"]) for r in got_df.collect()}
    assert got == want
    bad = sorted((e["file_name"], e["line"], e["reason"]) for e in exp if e["reason"])
    got_bad = sorted((r["file_name"], r["line"], r["reason"]) for r in spark.read.parquet(f"{tmp_root}/q").collect())
    assert got_bad == bad


def test_dedup_totals(spark, odd_dir):
    seen = set()
    totals = defaultdict(lambda: [0, 0, 0])
    for r in ref.rows(odd_dir, "flow_log"):
        if (r["file_name"], r["line"]) in seen:
            continue
        seen.add((r["file_name"], r["line"]))
        phone, up, down, _, _, reason = ref.traffic_parse(r["line"])
        if reason is None:
            t = totals[phone]
            t[0] += up
            t[1] += down
            t[2] += 1
    want = {p: (u, d, u + d, n) for p, (u, d, n) in totals.items()}
    got = {r["phone"]: (r["upload"], r["download"], r["total"], r["lines"])
           for r in J.traffic_totals_dedup(spark, odd_dir).collect()}
    assert got == want


def _event_valid(exp):
    return [e for e in exp if e["reason"] is None and e["ev"] is not None]


def test_late_lines(spark, odd_dir):
    exp = _event_valid(_expected(odd_dir))
    want = defaultdict(lambda: [0, 0, None])
    for e in exp:
        lag = int(e["arrived_at"].timestamp() * 1000) - e["ev"]
        w = want[e["file_name"]]
        w[0] += 1
        w[1] += lag > 2 * 3600 * 1000
        w[2] = lag if w[2] is None else max(w[2], lag)
    got = {r["file_name"]: [r["lines"], r["late_lines"], r["max_lateness_ms"]]
           for r in J.traffic_late_lines(spark, odd_dir).collect()}
    assert got == {k: list(v) for k, v in want.items()}


def test_daily_totals_replace_days(spark, odd_dir, tmp_root):
    exp = _event_valid(_expected(odd_dir))
    want = defaultdict(lambda: [0, 0, 0])
    for e in exp:
        day = dt.datetime.fromtimestamp(e["ev"] // 1000, dt.timezone.utc).date()
        w = want[(day, e["phone"])]
        w[0] += e["up"]
        w[1] += e["down"]
        w[2] += 1
    valid = T.valid_only(J.with_event_reason(parse_lines(J.flow_log(spark, odd_dir))))
    table = f"{tmp_root}/daily"
    J.write_daily_totals(valid, table)
    J.write_daily_totals(valid, table)  # a rerun gives the same table
    got = {(r["day"], r["phone"]): [r["upload"], r["download"], r["lines"]]
           for r in spark.read.parquet(table).collect()}
    assert got == {k: list(v) for k, v in want.items()}
    # New input replaces only its own days.
    first_day = min(d for d, _ in want)
    one_day = valid.where(T.event_day() == F.lit(first_day)).limit(1)
    J.write_daily_totals(one_day, table)
    after = spark.read.parquet(table)
    assert after.where(F.col("day") == F.lit(first_day)).count() == 1
    assert after.where(F.col("day") != F.lit(first_day)).count() == sum(1 for d, _ in want if d != first_day)


def test_distinct_phones_and_quantiles(spark, sf_dir):
    exp = _expected(sf_dir)
    per_day = defaultdict(set)
    for e in _event_valid(exp):
        per_day[dt.datetime.fromtimestamp(e["ev"] // 1000, dt.timezone.utc).date()].add(e["phone"])
    got = {r["day"]: r["phones_est"] for r in J.traffic_distinct_phones_approx(spark, sf_dir).collect()}
    assert set(got) == set(per_day)
    for day, phones in per_day.items():
        n = len(phones)
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n
    by_cat = defaultdict(list)
    for e in exp:
        if e["reason"] is None:
            by_cat[e["cat"]].append(e["up"] + e["down"])
    for r in J.traffic_bytes_quantiles_approx(spark, sf_dir).collect():
        vals = sorted(by_cat[r["category"]])
        n = len(vals)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_top_phones(spark, odd_dir):
    got = J.traffic_top_phones(spark, odd_dir, 5).orderBy("rank").collect()
    totals = {r["phone"]: r["total"] for r in T.phone_totals(T.valid_only(parse_lines(J.flow_log(spark, odd_dir))))
              .collect()}
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:5]
    assert [(r["rank"], r["phone"], r["total"]) for r in got] == [(i + 1, p, t) for i, (p, t) in enumerate(want)]


def test_strict_totals_written_sorted(spark, tmp_root):
    # Made-up log lines for the test: two phones, one line with an empty unused field and no status.
    lines = ["t0\t0102\tx\tx\tx\tx\tx\tx\t100\t2000\tok", "t1\t0101\tx\tx\tx\tx\tx\tx\t7\t0\tok",
             "t2\t0102\tx\t\t\tx\tx\tx\t50\t25"]
    df = spark.createDataFrame([("f", dt.datetime(2022, 3, 1), s) for s in lines], "file_name string, arrived_at timestamp, line string")
    J.write_totals_text(df, f"{tmp_root}/out")
    assert [r["value"] for r in spark.read.text(f"{tmp_root}/out").collect()] == ["0101\t7\t0\t7", "0102\t150\t2025\t2175"]
    with pytest.raises(Exception):
        J.write_totals_text(df, f"{tmp_root}/out")  # an existing folder is refused


@pytest.mark.parametrize("bad", ["t\t1\tx\tx\tx\tx\tx\tx\t5", "", "t\t1\tx\tx\tx\tx\tx\tx\tabc\t1",
                                 "t\t1\tx\tx\tx\tx\tx\tx\t1.5\t1", "t\t1\tx\tx\tx\tx\tx\tx\t1_2\t1",
                                 "t\t1\tx\tx\tx\tx\tx\tx\t 12\t1", "t\t1\tx\tx\tx\tx\tx\tx\t1\t2\r"])
def test_strict_totals_fail_and_write_nothing(spark, tmp_root, bad):
    good = "t\t1\tx\tx\tx\tx\tx\tx\t1\t1"
    df = spark.createDataFrame([("f", dt.datetime(2022, 3, 1), s) for s in (good, bad)],
                               "file_name string, arrived_at timestamp, line string")
    with pytest.raises(Exception):
        J.write_totals_text(df, f"{tmp_root}/out")
    import os
    assert not os.path.exists(f"{tmp_root}/out")


def test_overflow_fails(spark, tmp_root):
    big = str(2 ** 62)
    rows = [("f", dt.datetime(2022, 3, 1), f"t\t1\tx\tx\tx\tx\tx\tx\t{big}\t0")] * 2
    df = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line string")
    with pytest.raises(Exception):
        J.write_totals_text(df, f"{tmp_root}/out")


def test_unicode_digits_count_by_value(spark):
    # Made-up lines: Arabic-Indic and Devanagari digits in the byte fields.
    df = spark.createDataFrame([("f", dt.datetime(2022, 3, 1), "t\t1\tx\tx\tx\tx\tx\tx\t١٢\t१")],
                               "file_name string, arrived_at timestamp, line string")
    r = T.phone_totals(T.valid_only(parse_lines(df))).first()
    assert (r["upload"], r["download"], r["total"]) == (12, 1, 13)


def test_event_time_out_of_range_is_rejected(spark):
    # Made-up lines: an event time far beyond the timestamp range, and a normal one.
    lines = ["99999999999999999\t1\tx\tx\tx\tx\tx\tx\t5\t5", "1646096855932\t1\tx\tx\tx\tx\tx\tx\t1\t1"]
    df = spark.createDataFrame([("f", dt.datetime(2022, 3, 1), s) for s in lines],
                               "file_name string, arrived_at timestamp, line string")
    valid = T.valid_only(J.with_event_reason(parse_lines(df)))
    assert [r["lines"] for r in T.daily_totals(valid).collect()] == [1]


def test_hot_phone_is_pre_aggregated(spark):
    # Made-up lines: one phone holds a third of all lines.
    rows = [("f", dt.datetime(2022, 3, 1), f"t\t{'hot' if i % 3 == 0 else 'p%d' % i}\tx\tx\tx\tx\tx\tx\t{i}\t1")
            for i in range(300)]
    df = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line string").repartition(6)
    totals = T.phone_totals(T.valid_only(parse_lines(df)))
    got = {r["phone"]: r["upload"] for r in totals.collect()}
    assert got["hot"] == sum(range(0, 300, 3)) and len(got) == 201
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan  # map-side combine before the shuffle


def test_sums_fail_only_if_the_final_sum_leaves_the_range(spark):
    from quarry.operators import traffic as T
    big = 2**62
    rows = spark.createDataFrame([("a", big, 0), ("a", big, 0), ("a", -big, 0)], "phone string, upload bigint, download bigint")
    assert T.phone_totals(rows).first()["upload"] == big
    with pytest.raises(Exception, match="BIGINT range"):
        T.phone_totals(rows.where("upload > 0")).collect()


def test_an_empty_phone_counts_as_a_phone(spark):
    from quarry.operators import traffic as T
    rows = spark.createDataFrame([("", 0), ("1", 0), ("1", 0)], "phone string, event_ms bigint")
    assert T.distinct_phones_per_day(rows).first()["phones_est"] == 2


def test_log_folder_is_totalled_into_a_new_folder(spark, tmp_root):
    # Made-up log lines; the file names hold characters that paths escape.
    line = lambda phone, up, down: "\t".join(["1", phone, "m", "i", "h", "", "1", "1", str(up), str(down)])
    logs = {"gw 1+a.log": [line("2", 1, 2), line("10", 3, 4), line("2", 1, 2)], "gw%20é.log": [line("10", 5, 6)]}
    os.makedirs(f"{tmp_root}/logs")
    for name, lines in logs.items():
        with open(f"{tmp_root}/logs/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    got = J.total_log_folder(spark, f"{tmp_root}/logs", f"{tmp_root}/out")
    assert {tuple(r) for r in got.collect()} == {
        ("phone", "10", 2, 8, 10, 18), ("phone", "2", 2, 2, 4, 6), ("file", "gw 1+a.log", 3, 5, 8, 13), ("file", "gw%20é.log", 1, 5, 6, 11)}
    written = "".join(open(f"{tmp_root}/out/{f}").read() for f in sorted(os.listdir(f"{tmp_root}/out")) if f.startswith("part-"))
    assert written == "10\t8\t10\t18\n2\t2\t4\t6\n"
    with pytest.raises(FileExistsError):
        J.total_log_folder(spark, f"{tmp_root}/logs", f"{tmp_root}/out")
    with open(f"{tmp_root}/logs/bad.log", "w") as f:
        f.write("too short\n")
    with pytest.raises(Exception, match="too_few_fields"):
        J.total_log_folder(spark, f"{tmp_root}/logs", f"{tmp_root}/out2")
    assert not os.path.exists(f"{tmp_root}/out2")


def test_quota_of_a_busy_phone(spark):
    # Made-up lines: one phone has a third of them, corrections are negative, some share an instant.
    r = random.Random(6)
    start = 1_648_000_000_000
    lines = [("busy" if i % 3 == 0 else f"p{i % 40}", start + r.randrange(40) * 40_000_000, r.choice([5, 40, -30]), r.choice([0, 9])) for i in range(3000)]
    df = spark.createDataFrame(lines, "phone string, event_ms bigint, upload bigint, download bigint")
    used, first, total = defaultdict(int), {}, defaultdict(int)
    by_instant = defaultdict(int)
    for phone, ms, up, down in lines:
        by_instant[phone, ms] += up + down
    for (phone, ms), n in sorted(by_instant.items(), key=lambda x: x[0][1]):
        month = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m-01")
        used[phone, month] += n
        total[phone, month] = used[phone, month]
        if used[phone, month] > 300:
            first.setdefault((phone, month), (ms, used[phone, month]))
    got = {(x["phone"], str(x["month"])): (x["ms"], x["used_bytes"], x["month_bytes"])
           for x in T.quota_crossings(df, 300).withColumn("ms", F.unix_millis("crossed_at")).collect()}
    assert got == {k: (*v, total[k]) for k, v in first.items()} and len(got) > 10


def test_sessions_of_a_busy_phone(spark):
    # Made-up lines: one phone has a third of them; sessions cross hours, stand exactly a gap apart or share an instant.
    r = random.Random(8)
    gap = 1_800_000
    times = [i * 600_000 + r.choice([0, 0, 1]) for i in range(400) if i % 50 < 30] + [10 ** 10, 10 ** 10 + gap, 10 ** 10 + 2 * gap + 1, -5, 5]
    lines = [("busy" if i % 3 == 0 else f"p{i % 60}", r.choice(times), r.choice(["", "a", "b", "A"]), i, -1) for i in range(2500)]
    df = spark.createDataFrame(lines, "phone string, event_ms bigint, host string, upload bigint, download bigint")
    want = []
    last = {}
    for phone, ms, host, up, down in sorted(lines, key=lambda x: x[:2]):
        s = last.get(phone)
        if s is None or ms - s["end"] > gap:
            s = last[phone] = {"phone": phone, "start": ms, "lines": 0, "up": 0, "down": 0, "hosts": set()}
            want.append(s)
        s["end"] = ms
        s["lines"] += 1
        s["up"] += up
        s["down"] += down
        s["hosts"].add(host)
    got = T.sessions(df, gap).select("phone", F.unix_millis("session_start"), F.unix_millis("session_end"), "lines", "upload", "download", "hosts")
    assert sorted(tuple(x) for x in got.collect()) == sorted(
        (s["phone"], s["start"], s["end"], s["lines"], s["up"], s["down"], len(s["hosts"])) for s in want)
    assert len(want) > 100 and T.sessions(df.limit(0)).count() == 0


def test_loading_log_files_again_adds_only_what_is_missing(spark, tmp_root):
    # Made-up log lines: a repeated one, equal fields written differently, the same line in two files, unusable ones.
    line = lambda ms, status="200", up="5": "\t".join([str(ms), "1", "dev", "ip", "", "news", "3", "x", up, "7", status])
    day = 86_400_000
    first = [("a", line(1)), ("a", line(1)), ("a", line(1, up="+5")), ("b", line(1)), ("b", line(day, "200\r")), ("b", line("soon")), ("b", "short")]
    more = [("b", line(1)), ("b", line("soon")), ("c", line(1)), ("c", line(3 * day)), ("c", line(2, up="many"))]
    load = lambda rows: J.load_warehouse(spark.createDataFrame(rows, "file_name string, line string"), f"{tmp_root}/lines", f"{tmp_root}/bad")
    view = lambda df: sorted((str(x["day"]), x["file_name"], x["up_packets"], x["down_packets"], x["upload"], x["status"]) for x in df.collect())
    want = [("1970-01-01", "a", 3, None, 5, 200)] * 2 + [("1970-01-01", "b", 3, None, 5, 200), ("1970-01-02", "b", 3, None, 5, None)]
    assert view(load(first)) == want
    assert view(load(first)) == want
    want += [("1970-01-01", "c", 3, None, 5, 200), ("1970-01-04", "c", 3, None, 5, 200)]
    assert view(load(more)) == sorted(want)
    assert view(load([])) == sorted(want)
    assert sorted((x["file_name"], x["reason"]) for x in spark.read.parquet(f"{tmp_root}/bad").collect()) == [
        ("b", "bad_time"), ("b", "too_few_fields"), ("c", "bad_upload")]
