"""Joins along time, daily summaries and the jobs over user behaviour."""

import bisect
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logsift.operators import audit as audit_operators
from logsift.operators import summaries
from logsift.operators.overlap import common_members
from logsift.operators.timelines import as_of_join, interval_join, last_before
from logsift.plans import audit, behaviour
from tests.conftest import as_bag, assert_same, duck

CASES = [
    (behaviour.purchases_with_last_search, behaviour.PURCHASES_WITH_LAST_SEARCH_SQL),
    (behaviour.views_before_purchase, behaviour.VIEWS_BEFORE_PURCHASE_SQL),
    (behaviour.user_action_table, behaviour.USER_ACTION_TABLE_SQL),
    (behaviour.visit_funnel, behaviour.VISIT_FUNNEL_SQL),
    (behaviour.searches_without_hits, behaviour.SEARCHES_WITHOUT_HITS_SQL),
    (behaviour.related_pages, behaviour.RELATED_PAGES_SQL),
    (audit.duplicate_audit_cube, audit.DUPLICATE_AUDIT_CUBE_SQL),
    (audit.unusual_source_days, audit.UNUSUAL_SOURCE_DAYS_SQL),
]
START = datetime(2024, 3, 4)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.fixture(scope="module")
def sides():
    """Made-up rows of a busy key, a null key and a few others, with many equal times."""
    rng = random.Random(8)
    key = lambda: rng.choice(["hot"] * 8 + ["b", "c", None])
    time = lambda: START + timedelta(seconds=rng.randrange(0, 3000, 20))
    left = [(key(), time(), i) for i in range(400)]
    right = [(key(), time(), rng.choice("xyz")) for _ in range(300)]
    return left + [("only left", START, -1)], right + [("only right", START, "x")]


@pytest.fixture(scope="module")
def frames(spark, sides):
    return (
        spark.createDataFrame(sides[0], "k string, lt timestamp_ntz, i int"),
        spark.createDataFrame(sides[1], "k string, rt timestamp_ntz, v string"),
    )


def test_last_row_before_each_row(sides, frames):
    expected = []
    for k, t, i in sides[0]:
        earlier = max(((rt, v) for rk, rt, v in sides[1] if rk == k and rt < t), default=(None, None))
        expected.append((k, t, i, *earlier))
    got = as_of_join(*frames, "k", "lt", "rt", ["v"])
    assert got.columns == ["k", "lt", "i", "rt", "v"]
    assert as_bag(got.collect()) == as_bag(expected)
    assert as_of_join(frames[0], frames[1].limit(0), "k", "lt", "rt", ["v"]).where("v IS NULL AND rt IS NULL").count() == len(sides[0])
    assert as_of_join(frames[0].limit(0), frames[1], "k", "lt", "rt", ["v"]).count() == 0


@pytest.mark.parametrize("rows_per_task", [20, 1_000_000])
def test_rows_within_an_interval(sides, frames, rows_per_task):
    within = timedelta(seconds=60)
    expected = [(k, t, i, rt, v) for k, t, i in sides[0] for rk, rt, v in sides[1] if rk == k and t - within <= rt < t]
    got = interval_join(*frames, "k", "lt", "rt", within, rows_per_task).select("k", "lt", "i", "rt", "v")
    assert as_bag(got.collect()) == as_bag(expected)


def test_a_busy_key_is_spread_by_position(spark):
    """All rows are of one key and one hour, and still no range of rows holds much more than its share."""
    rows = spark.range(4000).select(F.lit("k").alias("k"), "id")
    found = last_before(rows, "k", ["id"], {"thousand": F.when(F.col("id") % 1000 == 0, F.col("id"))}).collect()
    assert {r.id: r.thousand for r in found} == {i: (i - 1) // 1000 * 1000 if i else None for i in range(4000)}
    ranges = rows.repartitionByRange(8, "k", "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(ranges) == 8 and max(r["count"] for r in ranges) < 1000


def test_funnel_steps_need_strictly_later_events(spark):
    at = lambda minutes: START + timedelta(minutes=minutes)
    rows = [
        (1, "page_view", at(0)), (1, "add_to_cart", at(1)), (1, "purchase", at(2)),
        (2, "page_view", at(0)), (2, "add_to_cart", at(0)), (2, "purchase", at(2)),
        (3, "add_to_cart", at(0)), (3, "page_view", at(1)), (3, "purchase", at(2)), (3, "add_to_cart", at(3)),
        (4, "purchase", at(0)), (4, None, at(1)),
        (5, "page_view", at(1430)), (5, "add_to_cart", at(1445)), (5, "purchase", at(1446)),
        (5, "page_view", at(1476)), (5, "purchase", at(1507)),
    ]
    events = spark.createDataFrame(rows, "user_id bigint, action string, event_time timestamp_ntz")
    day = START.date()
    assert sorted(behaviour.funnel(events).collect()) == [(day, 5, 4, 3, 2), (day + timedelta(days=1), 1, 0, 0, 0)]
    assert behaviour.funnel(events.limit(0)).count() == 0


def test_searches_that_no_post_answers(spark):
    made = [(1, "Red  shoe"), (2, "shoe red red"), (2, "blue"), (3, "shoe blue"), (3, "green"), (4, "!"), (4, None), (None, "green hat")]
    events = spark.createDataFrame(made, "user_id bigint, query string")
    posts = spark.createDataFrame([(1, "a red shoe"), (2, "blue"), (3, None), (4, "blue hat, red"), (4, "blue hat, red")], "post_id bigint, contents string")
    missed = lambda some: sorted(behaviour.unanswered_searches(events, some).collect())
    assert missed(posts) == [("blue shoe", 1, 1), ("green", 1, 1), ("green hat", 1, 0)]
    assert missed(posts.limit(0)) == [("blue", 1, 1), ("blue shoe", 1, 1), ("green", 1, 1), ("green hat", 1, 0), ("red shoe", 2, 2)]
    assert behaviour.unanswered_searches(events.limit(0), posts).count() == 0


@pytest.mark.parametrize("groups_per_block,rows_per_task", [(1000, 250_000), (7, 90)])
def test_common_members_of_groups(spark, groups_per_block, rows_per_task):
    rng = random.Random(5)
    rows = [(f"g{rng.randrange(40)}", rng.randrange(60)) for _ in range(500)]
    rows += [(f"g{i}", 1000) for i in range(40)] + [("g0", i) for i in range(60)] + [("alone", 2000), (None, 1), ("g1", None)]
    sets = {}
    for group, member in rows:
        if group is not None and member is not None:
            sets.setdefault(group, set()).add(member)
    expected = {(a, b, len(sets[a] & sets[b])) for a in sets for b in sets if a != b and sets[a] & sets[b]}
    df = spark.createDataFrame(rows, "page string, user bigint")
    found = common_members(df, "page", "user", groups_per_block, rows_per_task).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert common_members(df.limit(0), "page", "user").count() == 0


def test_days_at_exactly_twice_or_half_are_usual(spark):
    per_day = {"steady": [2, 4, 1, 2], "bursts": [0, 0, 0, 1], "uneven": [1, 2, 5, 9]}
    rows = [(s, i, 86_400_000 * day + i, "m") for s, days in per_day.items() for day, n in enumerate(days) for i in range(n)]
    records = spark.createDataFrame(rows + rows[:5], "src_file string, clf_id bigint, clf_utc_ms bigint, message string")
    day = lambda i: datetime(1970, 1, 1 + i).date()
    found = sorted(audit_operators.unusual_days(records, 0, 4).collect())
    assert found == [("bursts", day(3), 1, 0.0), ("uneven", day(0), 1, 3.5), ("uneven", day(3), 9, 3.5)]


def test_cube_without_groups_and_with_unknown_owners(spark):
    groups = spark.createDataFrame([(0, "a", 1, 3), (0, "gone", 1, 2)], "slice_start bigint, src_file string, clf_id bigint, copies bigint")
    sources = spark.createDataFrame([("a", None, "t"), ("a", "z", None), ("a", "z", "q")], "src_file string, category string, team string")
    day, got = datetime(1970, 1, 1).date(), audit_operators.surplus_cube(groups, sources).collect()
    assert (day, "z", "q", False, False, False, 2, 1) in got and (day, None, None, False, False, False, 1, 1) in got
    assert (None, None, None, True, True, True, 3, 2) in got and len(got) == 2 * 8 - 2
    assert audit_operators.surplus_cube(groups.limit(0), sources).collect() == [(None, None, None, True, True, True, 0, 0)]


def test_weekly_users_are_close_to_the_true_numbers(spark, sf001):
    _, rows = duck(sf001, behaviour.EVENTS_SQL + """
        , d AS (SELECT DISTINCT page, CAST(event_time AS DATE) AS day, user_id FROM e WHERE page IS NOT NULL)
        SELECT page, day + i AS until, count(DISTINCT user_id) FROM d, (SELECT unnest(range(7)) :: INTEGER AS i)
        WHERE day + i <= (SELECT max(day) FROM d) GROUP BY ALL""")
    true = {(page, day): n for page, day, n in rows}
    got = {(r.page, r.day): r.users for r in behaviour.page_weekly_users(spark, sf001).collect()}
    assert got.keys() == true.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in true.items())


def test_distinct_counts_of_large_days(spark):
    rows = spark.range(300_000).select(F.lit("p").alias("page"), (F.col("id") % 100_000).alias("user"), F.timestamp_seconds(F.col("id")).alias("t"))
    days = summaries.store_by_day(spark, rows, "page", "t", summaries.distinct_values("user"), "large_days")
    last = summaries.over_last_days(days, "page", 7, summaries.merged_distinct("summary")).orderBy(F.desc("day"))
    assert last.select(F.hll_sketch_estimate("summary")).first()[0] == pytest.approx(100_000, rel=0.05)


def assert_ranks(values, shares):
    values.sort()
    for q, x in shares.items():
        below, up_to = bisect.bisect_left(values, x) / len(values), bisect.bisect_right(values, x) / len(values)
        assert below < up_to and below <= q + 0.01 and up_to >= q - 0.01


def test_percentiles_are_within_one_percent_in_rank(spark, sf001):
    _, rows = duck(sf001, behaviour.EVENTS_SQL + "SELECT page, list(dwell_ms) FROM e WHERE page IS NOT NULL AND dwell_ms IS NOT NULL GROUP BY page")
    true = dict(rows)
    got = behaviour.page_dwell_percentiles(spark, sf001).collect()
    assert {r.page: r.events for r in got} == {page: len(v) for page, v in true.items()}
    for r in got:
        assert_ranks(true[r.page], {0.5: r.p50, 0.95: r.p95, 0.99: r.p99})


def test_percentiles_of_many_skewed_values(spark):
    rows = spark.range(200_000).select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 5).alias("t"), (F.pow(F.col("id") % 9973, 3) - 99).cast("bigint").alias("v"))
    days = summaries.store_by_day(spark, rows, "k", "t", summaries.value_ranks("v"), "skewed_values")
    merged = days.agg(summaries.merged_ranks("summary").alias("summary"))
    [found] = merged.select(*summaries.percentiles("summary", {"p50": 0.5, "p99": 0.99})).collect()
    assert_ranks([(i % 9973) ** 3 - 99 for i in range(200_000)], {0.5: found.p50, 0.99: found.p99})
