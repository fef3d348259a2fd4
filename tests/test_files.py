import json
import os

import pytest

from logsift.plans import files as fp
from logsift.sources import files
from tests.conftest import as_bag, assert_same, duck

CASES = [
    (fp.daily_log_partitions, fp.DAILY_LOG_PARTITIONS_SQL),
    (fp.text_sink_roundtrip, fp.TEXT_SINK_ROUNDTRIP_SQL),
    (fp.csv_roundtrip, fp.CSV_ROUNDTRIP_SQL),
    (fp.sequence_file_roundtrip, fp.SEQUENCE_FILE_ROUNDTRIP_SQL),
    (fp.parquet_overwrite, fp.PARQUET_OVERWRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_daily_read_prunes_partitions(spark, sf001):
    plan = fp.daily_log_partitions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_text_sink_writes_eight_files(spark, sf001, tmp_path):
    from logsift.sources.tables import read_table

    path = os.path.join(str(tmp_path), "lines")
    files.write_lines(read_table(spark, sf001, "access_log"), "line", path, 8)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 8


def brute_status(value):
    try:
        d = json.loads(value)
    except (ValueError, TypeError):
        return None
    return d if isinstance(d, dict) else None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_status_json(spark, request, which):
    from datetime import datetime

    data_dir = request.getfixturevalue(which)
    _, rows = duck(data_dir, "SELECT line_id, value FROM status_lines")
    expected = []
    for line_id, value in rows:
        d = brute_status(value)
        if d is None:
            continue
        try:
            created = datetime.strptime(d.get("createdAt"), "%b %d, %Y %I:%M:%S %p")
        except (TypeError, ValueError):
            created = None
        flag = d.get("isPossiblySensitive")
        user = d.get("user") or {}
        expected.append((line_id, d.get("id"), created, d.get("text"), d.get("retweetCount"),
                         flag if isinstance(flag, bool) else None, user.get("id"), user.get("screenName"),
                         d.get("hashtagEntities")))
    assert as_bag(fp.status_json_to_parquet(spark, data_dir).collect()) == as_bag(expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_json_flag_export(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = duck(data_dir, "SELECT line_id, value FROM status_lines")
    expected = {}
    for line_id, value in rows:
        d = brute_status(value)
        if d is not None and d.get("isPossiblySensitive") is True:
            expected[line_id] = d
    got = fp.json_flag_export(spark, data_dir).collect()
    assert {r.line_id for r in got} == set(expected)
    for r in got:
        assert json.loads(r.json) == expected[r.line_id]
        assert r.status_id == expected[r.line_id]["id"]


def test_word_and_field_splitting(spark, tmp_path):
    # Made-up lines covering empty words, tabs-only lines and trailing carriage returns.
    path = os.path.join(str(tmp_path), "t")
    os.makedirs(path)
    with open(os.path.join(path, "a.txt"), "w", newline="") as fh:
        fh.write("a  b \r\n\t\t\nx\ty\t\t\n\n")
    words = {r.word: r["count"] for r in fp.word_count(spark, path).collect()}
    assert words == {"a": 1, "b": 1, "": 3, "\t\t": 1, "x\ty\t\t": 1}
    fields = {r.field: r["count"] for r in fp.access_log_field_count(spark, path).collect()}
    assert fields == {"a  b \r": 1, "": 2, "x": 1, "y": 1}


def test_float_text_keeps_every_double(spark):
    import math

    from pyspark.sql import functions as F

    values = [float("nan"), float("inf"), -float("inf"), -0.0, 0.0, 1e-300, 5e-324, 1.7976931348623157e308,
              0.1 + 0.2, -123456.789, None]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    back = df.select(F.col("x").cast("string").cast("double").alias("x")).collect()
    for v, r in zip(values, back):
        if v is None or math.isnan(v):
            assert (r.x is None) == (v is None) and (v is None or math.isnan(r.x))
        else:
            assert r.x == v and math.copysign(1, r.x) == math.copysign(1, v)
