import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from logsift.operators.timelines import streaks
from logsift.plans import service
from tests.conftest import assert_same

CASES = [
    (service.endpoint_response_times, service.ENDPOINT_RESPONSE_TIMES_SQL),
    (service.failure_streaks, service.FAILURE_STREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_streaks_equal_a_plain_loop(spark):
    rng = random.Random(4)
    # One key holds most rows and one of its streaks is longer than a task's share of them.
    rows = [("hot", n, True if 1000 < n < 2500 else rng.choice([True, True, False, None])) for n in range(4000)]
    rows += [(rng.choice(["a", "b", None]), n, rng.random() < 0.6) for n in range(4000, 4300)] + [("all", n, True) for n in range(5000, 5020)]
    df = spark.createDataFrame(rows, "k STRING, n INT, ok BOOLEAN").repartition(8)
    found = streaks(df, "k", ["n"], F.col("ok")).groupBy("k", "streak").agg(F.min("n"), F.max("n"), F.count("*"))
    expected = set()
    for key in {r[0] for r in rows}:
        for holds, run in groupby((r for r in rows if r[0] == key), key=lambda r: r[2] is True):
            if holds:
                numbers = [r[1] for r in run]
                expected.add((key, numbers[0], numbers[-1], len(numbers)))
    got = [(r[0], *r[2:]) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_other_messages_take_no_part(spark):
    # Made-up records: a repeated delivery, a message without a request, one without a time.
    rows = [("s", 1, 5, "/a status=503 rt=7ms x")] * 2 + [("s", 2, 6, "started"), ("s", 3, None, "/a status=200 rt=1ms"), ("s", None, 5, "/a status=500 rt=9ms")]
    records = spark.createDataFrame(rows, "src_file STRING, clf_id BIGINT, clf_utc_ms BIGINT, message STRING")
    assert sorted((r.endpoint, r.status, r.response_ms) for r in service.requests(records).collect()) == [("/a", 500, 9), ("/a", 503, 7)]
    assert [(r.failures, r.endpoints) for r in service.failures_in_a_row(service.requests(records), 2).collect()] == [(2, 1)]
    assert service.failures_in_a_row(service.requests(records.limit(0)), 1).count() == 0
