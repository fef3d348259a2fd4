import pytest
from pyspark.sql import functions as F

from logsift.operators import keyed
from logsift.plans import keyed as kp
from tests.conftest import as_bag, assert_same

CASES = [
    (kp.join_changes_to_profiles, kp.JOIN_CHANGES_TO_PROFILES_SQL),
    (kp.join_copartitioned, kp.JOIN_CHANGES_TO_PROFILES_SQL),
    (kp.join_broadcast_sources, kp.JOIN_BROADCAST_SOURCES_SQL),
    (kp.join_star, kp.JOIN_STAR_SQL),
    (kp.source_day_grid, kp.SOURCE_DAY_GRID_SQL),
    (kp.roles_full_join, kp.ROLES_FULL_JOIN_SQL),
    (kp.union_all_halves, kp.UNION_ALL_HALVES_SQL),
    (kp.intersect_halves, kp.INTERSECT_HALVES_SQL),
    (kp.subtract_bag, kp.SUBTRACT_BAG_SQL),
    (kp.distinct_source_ids, kp.DISTINCT_SOURCE_IDS_SQL),
    (kp.mean_by_key, kp.MEAN_BY_KEY_SQL),
    (kp.numeric_stats, kp.NUMERIC_STATS_SQL),
    (kp.reduce_totals, kp.REDUCE_TOTALS_SQL),
    (kp.count_by_value, kp.COUNT_BY_VALUE_SQL),
    (kp.count_by_key, kp.COUNT_BY_KEY_SQL),
    (kp.members_by_key, kp.MEMBERS_BY_KEY_SQL),
    (kp.group_by_day, kp.GROUP_BY_DAY_SQL),
    (kp.last_value_by_key, kp.LAST_VALUE_BY_KEY_SQL),
    (kp.fold_by_key, kp.FOLD_BY_KEY_SQL),
    (kp.arg_max_by_key, kp.ARG_MAX_BY_KEY_SQL),
    (kp.neighbour_gaps, kp.NEIGHBOUR_GAPS_SQL),
    (kp.profile_change_cogroup, kp.PROFILE_CHANGE_COGROUP_SQL),
    (kp.changes_without_profile, kp.CHANGES_WITHOUT_PROFILE_SQL),
    (kp.profiles_with_changes, kp.PROFILES_WITH_CHANGES_SQL),
    (kp.latest_change_per_doc, kp.LATEST_CHANGE_PER_DOC_SQL),
    (kp.top_n, kp.TOP_N_SQL),
    (kp.take_ordered, kp.TAKE_ORDERED_SQL),
    (kp.sort_by_keyfunc, kp.SORT_BY_KEYFUNC_SQL),
    (kp.lookup_key, kp.LOOKUP_KEY_SQL),
    (kp.literal_lookup_join, kp.LITERAL_LOOKUP_JOIN_SQL),
    (kp.sql_over_view, kp.SQL_OVER_VIEW_SQL),
    (kp.filter_contains, kp.FILTER_CONTAINS_SQL),
    (kp.filter_all_of, kp.FILTER_ALL_OF_SQL),
    (kp.time_columns, kp.TIME_COLUMNS_SQL),
    (kp.record_columns, kp.RECORD_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_copartitioned_join_has_no_exchange(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = kp.join_copartitioned(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan, plan
        assert_same(df, sf001, kp.JOIN_CHANGES_TO_PROFILES_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stored_join_spreads_a_hot_key(spark):
    rows = [(1, i % 7) for i in range(500)] + [(2, i) for i in range(120)] + [(3, 1), (5, 2), (None, 5)]
    small = [(1, "a"), (1, "a2"), (3, "c"), (4, "d"), (None, "n")]
    joined = keyed.stored_join(spark.createDataFrame(rows, "k int, v int"), spark.createDataFrame(small, "k int, name string"), "k", 100)
    assert as_bag(joined.collect()) == as_bag((k, v, name) for k, v in rows for other, name in small if k is not None and k == other)
    tasks = joined.where("k = 1").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 5 and max(r["count"] for r in tasks) <= 400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join_on_a_hot_key(spark, how):
    # key 1 is hot and its rows repeat exactly; key 2 is hot but has no small rows
    rows = [(1, i % 7) for i in range(500)] + [(2, i) for i in range(120)] + [(3, 1), (5, 2), (None, 5)]
    big = spark.createDataFrame(rows, "k int, v int").repartition(5)
    small = spark.createDataFrame([(1, "a"), (1, "a2"), (3, "c"), (4, "d"), (None, "n")], "k int, name string")
    got = keyed.salted_join(big, small, "k", how=how, rows_per_task=40)
    want = big.join(small, "k", how)
    assert got.columns == want.columns
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_salted_join_splits_small_shares_and_refuses_outer_joins(spark):
    # key -1 holds under a thousandth of the rows, yet more than a task may take
    big = spark.range(100_000).select(F.when(F.col("id") < 90, -1).otherwise(F.col("id")).alias("k"), "id")
    small = spark.createDataFrame([(-1, "a"), (500, "b")], "k long, name string")
    joined = keyed.salted_join(big, small, "k", rows_per_task=20)
    assert joined.count() == 91
    with pytest.raises(ValueError):
        keyed.salted_join(big, small, "k", how="full")
    with pytest.raises(ValueError):
        keyed.salted_join(big, small, "k", how="right")


def test_subtract_keeps_every_copy(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(2,)], "v int")
    assert sorted(r.v for r in keyed.subtract_bag(left, right, "v").collect() if r.v is not None) == [1, 1]


def test_global_positions_are_dense(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("k"))
    got = keyed.global_positions(df, [F.col("k").cast("string")], 7).collect()
    expected = sorted(range(1000), key=str)
    assert [r.k for r in sorted(got, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in got) == list(range(1, 1001))


def test_broadcast_only_within_row_and_byte_bounds(spark, capsys):
    big = spark.createDataFrame([(i % 5, i) for i in range(200)], "k int, v int")
    small = spark.createDataFrame([(i, "x" * 40) for i in range(5)], "k int, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = []
        for side in (keyed.broadcast_if_small(small), keyed.broadcast_if_small(small, max_bytes=100),
                     keyed.broadcast_if_small(small, max_rows=4)):
            big.join(side, "k").explain()
            plans.append(capsys.readouterr().out)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[0]
    assert "BroadcastHashJoin" not in plans[1] and "BroadcastHashJoin" not in plans[2]
