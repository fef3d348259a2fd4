import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logsift.functions.access import typed_request
from logsift.operators import sampling
from logsift.operators.keyed import null_safe_join
from logsift.plans import cleaning, keyed, layout
from logsift.session import checkpoint_root, without_leftovers
from tests.conftest import assert_same, duck

CASES = [
    (cleaning.clean_log_table, cleaning.CLEAN_LOG_TABLE_SQL),
    (cleaning.expire_logs, cleaning.EXPIRE_LOGS_SQL),
    (cleaning.access_log_table, cleaning.ACCESS_LOG_TABLE_SQL),
    (keyed.chat_week_comparison, keyed.CHAT_WEEK_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_lines_that_are_no_requests(spark):
    # made-up access-log lines, dirty on purpose
    good = ["10.0.0.1", "-", "", "2024-03-04 00:00:00", "GET", " /a", "200", "-", "-", "Agent"]
    cases = {
        1: good,
        2: good + ["", ""],
        3: good + ["", "x"],
        4: good[:9],
        5: good[:3] + ["2024-02-30 00:00:00"] + good[4:],
        6: good[:3] + ["2024-03-04"] + good[4:],
        7: good[:6] + ["99999999999"] + good[7:],
        8: good[:6] + ["+200"] + good[7:],
        9: ["#10.0.0.1"] + good[1:],
        10: [""],
        11: good[:7] + ["12\n"] + good[8:],
    }
    df = spark.createDataFrame([(i, "\t".join(f)) for i, f in cases.items()], "i int, line string")
    got = {r.i: r.r and tuple(r.r) for r in df.select("i", typed_request(F.col("line")).alias("r")).collect()}
    request = ("10.0.0.1", None, "", datetime(2024, 3, 4), "GET", " /a", 200, None, None, "Agent")
    assert got == {i: request if i <= 2 else None for i in cases}


def test_visits_match_a_plain_loop(spark):
    rng = random.Random(5)
    start = 1_709_510_400_000
    values = []
    for user in (1, 2, 3):
        at = start + user
        for _ in range(300):  # made-up events, with pauses of exactly half an hour and just over it
            at += rng.choice([0, 1, 60_000, 900_000, 1_800_000, 1_800_001, 7_200_000])
            event = {"user_id": user, "ts": at, "page": rng.choice(["/a", "/b", "/A", None]), "dwell_ms": rng.choice([None, 5])}
            values.append(json.dumps(event | ({"query": "q"} if rng.random() < 0.2 else {})))
    values += values[:50] + ["{", "[]"]
    rng.shuffle(values)
    rows = [(None, v.encode(), "t", 0, i, datetime(2024, 3, 4), 0) for i, v in enumerate(values)]
    messages = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz, timestampType int"
    )
    expected = []
    events = sorted((json.loads(v) for v in set(values) - {"{", "[]"}), key=lambda e: (e["user_id"], e["ts"]))
    groups = []
    for e in events:
        if not groups or groups[-1][-1]["user_id"] != e["user_id"] or e["ts"] - groups[-1][-1]["ts"] > 1_800_000:
            groups.append([])
        groups[-1].append(e)
    when = lambda e: datetime(1970, 1, 1) + timedelta(milliseconds=e["ts"])
    for g in groups:
        dwell = [e["dwell_ms"] for e in g if e["dwell_ms"] is not None]
        expected.append((g[0]["user_id"], when(g[0]), when(g[-1]), len(g), len({e["page"] for e in g} - {None}), 0,
                         sum("query" in e for e in g), sum(dwell) if dwell else None))
    assert sorted(map(tuple, cleaning.visits(messages).collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_removed_deliveries(spark, request, which, monkeypatch):
    written = {}
    monkeypatch.setattr(cleaning, "publish", lambda spark, df, name: written.setdefault(name, df))
    data_dir = request.getfixturevalue(which)
    cleaning.clean_log_table(spark, data_dir)
    assert_same(written["log_records_removed"], data_dir, """
        SELECT * EXCLUDE (place) FROM (SELECT *, row_number() OVER (PARTITION BY src_file, clf_id, clf_utc_ms, message
          ORDER BY ingested_at, doc_id) AS place FROM log_records) WHERE place > 1""")


def test_nothing_is_left_but_the_result(spark, sf001, tmp_path):
    written = lambda: {p for p in Path(checkpoint_root(spark)).glob("logsift/*/*") if p.is_dir()}
    before, tables = written(), len(spark.catalog.listTables())
    with without_leftovers():
        keyed.join_copartitioned(spark, sf001).write.parquet(str(tmp_path / "joined"))
        cleaning.clean_log_table(spark, sf001).write.parquet(str(tmp_path / "clean"))
        assert written() > before and len(spark.catalog.listTables()) > tables
    assert written() == before and len(spark.catalog.listTables()) == tables
    assert spark.read.parquet(str(tmp_path / "joined")).count() > 0
    assert_same(spark.read.parquet(str(tmp_path / "clean")), sf001, cleaning.CLEAN_LOG_TABLE_SQL)


def test_null_keys_match_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (None, "y"), (4, "z")], "k int, r string")
    rows = lambda how: {tuple(r) for r in null_safe_join(left, right, ["k"], how).collect()}
    assert rows("inner") == {(1, "a", "x"), (None, "b", "y")}
    assert rows("right") == {(1, "a", "x"), (None, "b", "y"), (4, None, "z")}


def test_error_of_the_mean(spark, sf001):
    _, [(n, mean, deviation)] = duck(sf001, "SELECT count(clf_b2), avg(clf_b2), stddev_pop(clf_b2) FROM log_records")
    got = layout.bootstrap_mean_error(spark, sf001).first()
    assert (got.n, got.mean) == (n, pytest.approx(mean))
    assert got.std_error == pytest.approx(deviation / n**0.5, rel=0.4)


def test_samples_of_equal_and_of_no_values(spark):
    error = lambda df: sampling.bootstrap_means(df, "v", 100, 3).agg(F.stddev_samp("mean")).first()[0]
    equal = spark.range(50).select(F.lit(7).alias("v"))
    assert error(equal) == 0
    assert error(equal.select(F.lit(None).cast("int").alias("v"))) is None
