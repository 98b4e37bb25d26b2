import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.functions.pairs import pair_rows, parsed_pairs, sheet_is_bad
from rivulet.functions.text import concat_columns, substring_inclusive, substring_range
from rivulet.operators.joins import band_join
from rivulet.operators.runs import rising_runs
from rivulet.operators.scan import Running, range_bucket, running_aggregates
from rivulet.operators.windows import sessions

T0 = dt.datetime(2025, 6, 2, 6, 0, 0, tzinfo=dt.timezone.utc)


def test_running_aggregates_match_plain_window_for_any_bucket_width(spark):
    rows = [(k, i, (None if i % 7 == 3 else (i * 37) % 23 - 5)) for k in ("a", "b") for i in range(60)]
    rows += [("c", 0, None)]
    df = spark.createDataFrame(rows, "k string, pos long, v int")
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.pos): (r.mx, r.s, r.c) for r in df.select(
        "k", "pos", F.max("v").over(w).alias("mx"), F.sum("v").over(w).alias("s"),
        F.count("v").over(w).alias("c")).collect()}
    for width in (1, 4, 7, 1000):
        out = running_aggregates(df, ["k"], ["pos"], range_bucket("pos", width),
                                 [Running("mx", "max", "v"), Running("s", "sum", "v"), Running("c", "count", "v")])
        got = {(r.k, r.pos): (r.mx, r.s, r.c) for r in out.collect()}
        assert got == want, width


def test_previous_values(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([3, None, 5, 1, 5, 9])], "k string, pos long, v int")
    out = running_aggregates(df, ["k"], ["pos"], range_bucket("pos", 2), [Running("m", "max", "v")], previous=True)
    got = [(r.m_prev, r.m) for r in out.orderBy("pos").collect()]
    assert got == [(None, 3), (3, 3), (3, 5), (5, 5), (5, 5), (5, 9)]


def test_sessions_match_brute_force(spark):
    # Made-up event times: bursts split by gaps just under, at and over 5 s.
    offsets = [0, 1, 6, 11, 16.5, 30, 30, 35, 40.000001, 100, 160, 165]
    rows = [("s", T0 + dt.timedelta(seconds=o)) for o in offsets] + [("t", T0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")

    def brute(offs, gap):
        out, start, last, n = [], None, None, 0
        for o in sorted(offs):
            if last is not None and o - last <= gap:
                last, n = o, n + 1
            else:
                if start is not None:
                    out.append((start, last + gap, n))
                start, last, n = o, o, 1
        out.append((start, last + gap, n))
        return out

    for bucket in (1, 7, 60, 3600):
        got = sorted((r.session_start, r.session_end, r.n) for r in sessions(
            df, ["k"], "ts", 5, {"n": F.lit(1).cast("bigint")}, bucket_seconds=bucket).where("k = 's'").collect())
        want = sorted((T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b), n) for a, b, n in brute(offsets, 5))
        assert [(a.replace(tzinfo=None), b.replace(tzinfo=None), n) for a, b, n in got] == \
               [(a.astimezone(dt.timezone.utc).replace(tzinfo=None), b.astimezone(dt.timezone.utc).replace(tzinfo=None), n)
                for a, b, n in want], bucket


def test_band_join_matches_brute_force(spark):
    left = [(i, "p" if i % 3 else "q", T0 + dt.timedelta(seconds=i * 1.7)) for i in range(40)]
    right = [(100 + j, "p" if j % 2 else "q", T0 + dt.timedelta(seconds=j * 2.3)) for j in range(30)]
    l = spark.createDataFrame(left, "id long, key string, arr timestamp")
    r = spark.createDataFrame(right, "id long, key string, arr timestamp")
    got = sorted((x[0], x[1]) for x in band_join(l, r, "key", "arr", 5, "l", "r")
                 .select(F.col("l.id"), F.col("r.id")).collect())
    want = sorted((a, b) for a, ka, ta in left for b, kb, tb in right
                  if ka == kb and abs((ta - tb).total_seconds()) < 5)
    assert got == want


def test_substrings_count_code_points(spark):
    # Made-up introductions: short, empty, null and beyond-BMP text.
    texts = ["In my spare time", "short", "", None, "ab\U0001F600cdefghijklmnop"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    r = df.select(substring_range("t", 5, 13).alias("a"), substring_inclusive("t", 5, 13).alias("b")).collect()
    assert [x.a for x in r] == [" spare t", "", "", None, "efghijkl"]
    assert [x.b for x in r] == [" spare ti", "", "", None, "efghijklm"]


def test_concat_columns_skips_nulls(spark):
    df = spark.createDataFrame([(1, "zhangsan", 23), (2, None, None)], "id int, name string, age int")
    df = df.withColumn("id", F.col("id").cast("decimal(10,2)"))
    got = [r.line for r in df.select(concat_columns(df, "*").alias("line")).collect()]
    assert got == ["1.00,zhangsan,23", "2.00"]


def test_pairs_rules(spark):
    # Made-up score sheets: valid, empty, only commas, repeated subject, bad pieces.
    sheets = ["Chinese:90,Math:74,English:100,", "", ",,", None, "Math:1,Math:2", "Math:,Art:9",
              " Music : 74", "Art:9x", "a:99999999999", ":5"]
    df = spark.createDataFrame(list(enumerate(sheets)), "id int, s string").withColumn("p", parsed_pairs("s"))
    bad = {r.id for r in df.where(sheet_is_bad(F.col("p"))).collect()}
    assert bad == {5, 6, 7, 8}
    rows = df.where(~sheet_is_bad(F.col("p"))).select("id", F.inline_outer(pair_rows(F.col("p")))).collect()
    got = sorted((r.id, r.subject, r.score) for r in rows if r.subject is not None)
    assert got == sorted([(0, "Chinese", 90), (0, "Math", 74), (0, "English", 100), (4, "Math", 1), (4, "Math", 2),
                          (9, "", 5)])
    assert sorted(r.id for r in rows if r.subject is None) == [1, 2, 3]


def test_bucket_width_follows_density(spark):
    from rivulet.operators.scan import bucket_seconds_for, range_width_for

    # 6000 rows of one key inside one minute, and a sparse second key
    dense = [("hot", T0 + dt.timedelta(milliseconds=10 * i), i) for i in range(6000)]
    sparse = [("cold", T0 + dt.timedelta(minutes=i), i) for i in range(10)]
    df = spark.createDataFrame(dense + sparse, "k string, ts timestamp, seq long")
    assert bucket_seconds_for(df, ["k"], "ts", target_rows=600) == 6.0
    assert bucket_seconds_for(df, ["k"], "ts", target_rows=10**9) == 3600.0
    assert range_width_for(df, ["k"], "seq", target_rows=600, probe_width=6000) == 600


def test_rising_runs_for_any_bucket_width_with_each_row_read_once(spark):
    values = [3, 4, 5, 5, 6, 2, 1, 2, 3, 4, 5, 6, 7, 8, 0, 9]
    rows = [(k, i, v) for k in ("a", "b ") for i, v in enumerate(values)] + [("one", 5, 1), ("falls", 1, 2), ("falls", 2, 1)]
    df = spark.createDataFrame(rows, "k string, pos long, v int")
    carried = spark.createDataFrame([("a", (-3,), (-1,), 3, 0, 2), ("b ", (-1,), (-1,), 1, 3, 3), ("gone", (-9,), (-9,), 1, 7, 7)],
                                    "k string, start struct<pos: long>, end struct<pos: long>, n long, low int, high int")
    want = {("a", -3, 2, 6, 0, 5, False), ("b ", -1, -1, 1, 3, 3, False), ("b ", 0, 2, 3, 3, 5, False),
            ("gone", -9, -9, 1, 7, 7, True), ("one", 5, 5, 1, 1, 1, True), ("falls", 1, 1, 1, 2, 2, False), ("falls", 2, 2, 1, 1, 1, True)}
    for k in ("a", "b "):
        want |= {(k, 3, 4, 2, 5, 6, False), (k, 5, 5, 1, 2, 2, False), (k, 6, 13, 8, 1, 8, False), (k, 14, 15, 2, 0, 9, True)}
    for width in (1, 2, 5, 1000):
        kept = []
        runs = rising_runs(df, ["k"], ["pos"], "v", range_bucket("pos", width), carried, keep=lambda t: kept.append(t.persist()) or kept[-1])
        got = [(r.k, r.start.pos, r.end.pos, r.n, r.low, r.high, r.newest) for r in runs.collect()]
        assert len(got) == len(want) and set(got) == want, width
        # Whole and joined runs both come from the kept table, and the rows are not looked through again.
        leaves = runs._jdf.queryExecution().withCachedData().collectLeaves()
        assert len(kept) == 1
        assert sorted(leaves.apply(i).nodeName().split()[0] for i in range(leaves.size())) == ["InMemoryRelation", "InMemoryRelation", "LogicalRDD"]
        kept[0].unpersist()


def test_rows_that_come_twice_start_a_run_of_their_own(spark):
    df = spark.createDataFrame([("a", p, p) for p in (1, 2, 2, 3, 4, 4)], "k string, pos long, v int")
    got = {(r.start.pos, r.end.pos, r.n, r.low, r.high) for r in rising_runs(df, ["k"], ["pos"], "v", range_bucket("pos", 1000)).collect()}
    assert got == {(1, 1, 1, 1, 1), (2, 3, 3, 2, 3), (4, 4, 2, 4, 4)}
