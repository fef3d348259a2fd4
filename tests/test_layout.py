import math
import os

import pytest
from pyspark.sql import functions as F

from logsift.operators import charts, sampling
from logsift.plans import layout as lp
from tests.conftest import as_bag, assert_same, duck

CASES = [
    (lp.histogram, lp.HISTOGRAM_SQL),
    (lp.line_series, lp.LINE_SERIES_SQL),
    (lp.scatter_grid, lp.SCATTER_GRID_SQL),
    (lp.area_series, lp.AREA_SERIES_SQL),
    (lp.layout_by_rule, lp.LAYOUT_BY_RULE_SQL),
    (lp.partition_profile, lp.PARTITION_PROFILE_SQL),
    (lp.partition_totals, lp.PARTITION_TOTALS_SQL),
    (lp.partition_arrays, lp.PARTITION_ARRAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def n_rows(data_dir, table):
    return duck(data_dir, f"SELECT count(*) FROM {table}")[1][0][0]


def test_histogram_edges(spark):
    # Twelve values from 0 to 6 in three bins: edges 0, 2, 4, 6; the maximum joins the last bin.
    vals = [0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 3.9, 4.0, 5.0, 6.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [(r.bin, r["count"]) for r in charts.histogram(df, "v", bins=3).orderBy("bin").collect()]
    assert got == [(0, 4), (1, 5), (2, 3)]
    same = spark.createDataFrame([(5,), (5,)], "v int")
    assert [(r.bin, r["count"]) for r in charts.histogram(same, "v", 20).collect()] == [(0, 2)]
    assert charts.histogram(spark.createDataFrame([], "v int"), "v", 20).count() == 0


def test_sample_fraction_bounds(spark, sf001):
    n = n_rows(sf001, "log_records")
    got = lp.sample_fraction(spark, sf001).collect()
    assert abs(len(got) - 0.1 * n) <= 4 * math.sqrt(n * 0.09)
    _, rows = duck(sf001, "SELECT doc_id, src_file, clf_id FROM log_records")
    assert not (as_bag(got) - as_bag(rows))
    assert as_bag(got) == as_bag(lp.sample_fraction(spark, sf001).collect())


def test_sample_exact(spark, sf001):
    got = lp.sample_exact(spark, sf001).collect()
    _, rows = duck(sf001, "SELECT doc_id, src_file, clf_id FROM log_records")
    assert len(got) == 100 and not (as_bag(got) - as_bag(rows))
    small = spark.createDataFrame([(i,) for i in range(7)], "k int")
    assert sorted(r.k for r in sampling.exact(small, 100, 1).collect()) == list(range(7))


def test_sample_exact_above_top_k_bound(spark, monkeypatch):
    monkeypatch.setattr(sampling, "TOP_K_MAX_ROWS", 5)
    # every value appears three times, so the sample may hold a value at most three times
    rows = [(i % 400,) for i in range(1200)]
    df = spark.createDataFrame(rows, "k int").repartition(6)
    got = sampling.exact(df, 250, 3, partitions=4).collect()
    assert len(got) == 250
    assert not (as_bag(got) - as_bag(rows))
    assert len(sampling.exact(df, 5000, 3, partitions=4).collect()) == 1200


def test_random_split(spark, sf001):
    got = lp.random_split(spark, sf001).collect()
    n = n_rows(sf001, "posts")
    assert len(got) == n and len({r.post_id for r in got}) == n
    for part, p in enumerate([0.1, 0.2, 0.7]):
        size = sum(1 for r in got if r.part == part)
        assert abs(size - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_rebalance(spark, sf001):
    r = lp.rebalance_table(spark, sf001).collect()[0]
    n = n_rows(sf001, "log_records")
    assert r.files == 16 and r.rows == n and r.max_file_rows <= 1.1 * n / 16


def test_layout_by_hash(spark, odd):
    r = lp.layout_by_hash(spark, odd).collect()[0]
    assert (r.partitions, r.rows, r.split_ids) == (32, n_rows(odd, "log_records"), 0)


def test_layout_by_range(spark, sf001):
    got = sorted(lp.layout_by_range(spark, sf001).collect(), key=lambda r: r.partition)
    assert sum(r.rows for r in got) == n_rows(sf001, "log_records")
    for a, b in zip(got, got[1:]):
        assert a.max_utc_ms < b.min_utc_ms


def test_rule_partitions_hold_their_remainder(spark, sf001):
    placed = lp._chat_by_rule(spark, sf001)
    bad = placed.filter(F.pmod("role_id", F.lit(8)) != F.spark_partition_id()).count()
    assert bad == 0


def test_compact_never_adds_files(spark, tmp_path):
    src = os.path.join(str(tmp_path), "small")
    df = spark.createDataFrame([(i, "f", "x") for i in range(50)], "line_id bigint, file_path string, line string")
    df.repartition(3).write.parquet(src)
    r = lp.compact_files(spark, src, max_files=8).collect()[0]
    assert r.rows == 50 and 1 <= r.files <= 3
