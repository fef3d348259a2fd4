import pytest

from logsift.operators import udfs
from logsift.plans import keyed as kp
from logsift.plans import udfs as up
from tests.conftest import as_bag, assert_same, duck

CASES = [
    (up.map_partitions, up.MAP_PARTITIONS_SQL),
    (up.udtf_expand, up.UDTF_EXPAND_SQL),
    (up.foreach_partition_export, up.FOREACH_PARTITION_EXPORT_SQL),
    (up.custom_combiner, kp.MEAN_BY_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upper_udfs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = duck(data_dir, "SELECT doc_id, first_name, last_name FROM profiles")
    last = [(d, ln, None if ln is None else ln.upper()) for d, _, ln in rows]
    first = [(d, None if fn is None else fn.upper()) for d, fn, _ in rows]
    assert as_bag(up.udf_upper_column(spark, data_dir).collect()) == as_bag(last)
    assert as_bag(up.udf_sql(spark, data_dir).collect()) == as_bag(first)


def test_upper_full_mapping(spark):
    df = spark.createDataFrame([("straße",), (None,), (" é ",)], "t string")
    from logsift.operators.udfs import upper_text

    assert [r[0] for r in df.select(upper_text("t")).collect()] == ["STRASSE", None, " É "]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pipe_command(spark, request, which):
    from collections import Counter

    data_dir = request.getfixturevalue(which)
    _, rows = duck(data_dir, "SELECT first_name FROM profiles")
    ascii_upper = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    expected = Counter(n.translate(ascii_upper) for (n,) in rows)
    got = {r.line: r.copies for r in up.pipe_command(spark, data_dir).collect()}
    assert got == dict(expected)


def test_combiner_independent_of_partitioning(spark, sf001):
    from logsift.sources.tables import read_table

    records = read_table(spark, sf001, "log_records")
    args = (up._create, up._merge_value, up._merge_combiners, up._finish, "total bigint, n bigint",
            "src_file string, n bigint, total bigint, mean double")
    a = udfs.combine_by_key(records.repartition(1), "src_file", "clf_b2", *args)
    b = udfs.combine_by_key(records.repartition(13), "src_file", "clf_b2", *args)
    assert as_bag(a.collect()) == as_bag(b.collect())


def test_large_integers_and_nan_reach_user_functions(spark):
    """Made-up values that a detour over floating-point numbers or pandas nulls would change."""
    big = 2**53 + 1
    rows = spark.createDataFrame([("a", big), ("a", big), ("a", None), ("b", None)], "src_file string, clf_b2 bigint").coalesce(1)
    means = udfs.combine_by_key(
        rows, "src_file", "clf_b2", up._create, up._merge_value, up._merge_combiners, up._finish, "total bigint, n bigint",
        "src_file string, n bigint, total bigint, mean double",
    )
    assert {r.src_file: (r.n, r.total) for r in means.collect()} == {"a": (2, 2 * big), "b": (0, None)}
    chat = spark.createDataFrame(
        [(1, 1, float("nan"), "trade"), (2, big, None, "trade"), (3, 1, 1.0, "world")], "log_id bigint, role_id bigint, chat_msg double, channel string"
    )
    kept = udfs.map_partitions(chat, up._trade_filter, "log_id bigint, role_id bigint, chat_msg double")
    assert as_bag(kept.collect()) == as_bag([(1, 1, float("nan")), (2, big, None)])
