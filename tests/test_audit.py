import pytest
from pyspark.sql import functions as F

from logsift.functions.slices import SliceSpec
from logsift.operators import audit
from logsift.plans import audit as plans
from tests.conftest import assert_same

CASES = [
    (plans.duplicate_log_audit, plans.DUPLICATE_LOG_AUDIT_SQL),
    (plans.duplicate_groups, plans.DUPLICATE_GROUPS_SQL),
    (plans.duplicates_in_source, plans.DUPLICATES_IN_SOURCE_SQL),
    (plans.duplicate_id_sources, plans.DUPLICATE_ID_SOURCES_SQL),
    (plans.duplicate_drilldown, plans.DUPLICATE_DRILLDOWN_SQL),
    (plans.duplicate_excess, plans.DUPLICATE_EXCESS_SQL),
    (plans.duplicate_running_excess, plans.DUPLICATE_RUNNING_EXCESS_SQL),
    (plans.duplicate_field_pairs, plans.DUPLICATE_FIELD_PAIRS_SQL),
    (plans.time_slices, plans.TIME_SLICES_SQL),
    (plans.duplicate_audit_by_category, plans.DUPLICATE_AUDIT_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_evidence_ranks_and_sources(spark, sf001):
    got = plans.duplicate_id_evidence(spark, sf001).collect()
    sources = {r.src_file: r.copies for r in plans.duplicate_id_sources(spark, sf001).collect()}
    by_source = {}
    for r in got:
        by_source.setdefault(r.src_file, []).append(r.rank)
    assert set(by_source) == set(sources)
    for src, ranks in by_source.items():
        assert sorted(ranks) == list(range(1, min(4, sources[src]) + 1))


def log_rows(spark, rows):
    return spark.createDataFrame(rows, "src_file string, clf_id bigint, clf_utc_ms bigint")


def test_slice_edges(spark):
    # Start 1500 is rounded down to 1000, end 4000 is inclusive, 4001 and 999 fall outside.
    rows = [("a", 1, t) for t in (1100, 1600, 1700)] + [("a", 1, t) for t in (2100, 2200)]
    rows += [("a", 2, 1999), ("a", 2, 2000)]
    rows += [("b", 1, t) for t in (3500, 4000, 4001)] + [("b", 3, 999), ("b", 3, 1000)]
    rows += [("a", 9, None), ("a", 9, None)]
    groups = audit.duplicate_groups(log_rows(spark, rows), SliceSpec(1000, 1500, 4000))
    report = {(r.src_file, r.is_total): (r.surplus, r.dup_groups) for r in audit.duplicate_report(groups).collect()}
    assert report == {("a", False): (3, 2), ("b", False): (1, 1), (None, True): (4, 3)}
    ends = {r.slice_start: r.slice_end for r in groups.collect()}
    assert ends == {1000: 2000, 2000: 3000, 3000: 4001}


def test_empty_range_still_reports_total(spark):
    rows = [("a", 1, 10), ("a", 1, 11)]
    groups = audit.duplicate_groups(log_rows(spark, rows), SliceSpec(1000, 5000, 5000))
    assert [tuple(r) for r in audit.duplicate_report(groups).collect()] == [(None, True, 0, 0)]


def test_case_and_space_variants_are_distinct_sources(spark):
    rows = [("a.log", 1, 5), ("a.log ", 1, 6), ("A.log", 1, 7), ("a.log", 1, 8)]
    groups = audit.duplicate_groups(log_rows(spark, rows), SliceSpec(1000))
    assert [(r.src_file, r.copies) for r in groups.collect()] == [("a.log", 2)]


def test_surplus_law(spark, sf001):
    """Surplus equals rows in groups minus the number of groups."""
    from logsift.sources.tables import read_table

    records = read_table(spark, sf001, "log_records")
    groups = audit.duplicate_groups(records, SliceSpec(3_600_000))
    g = groups.agg(F.sum("copies").alias("rows"), F.count("*").alias("n")).collect()[0]
    total = [r for r in audit.duplicate_report(groups).collect() if r.is_total][0]
    assert total.surplus == g.rows - g.n


def test_owners_resolve_padded_names_and_conflicts(spark):
    rows = [("a.log", 1, 5), ("a.log", 1, 6), ("A.LOG ", 2, 7), ("A.LOG ", 2, 8), ("A.LOG ", 2, 9)]
    rows += [("b.log", 1, 5), ("b.log", 1, 6), ("c.log", 4, 1), ("c.log", 4, 2), ("d.log", 1, 1)]
    groups = audit.duplicate_groups(log_rows(spark, rows), SliceSpec(1000))
    sources = spark.createDataFrame(
        [(" a.log", "web", "x"), ("a.log", "web", "x"), ("b.log", "db", "y"), ("b.log", "app", None),
         ("d.log", "web", "x"), (None, "lost", "z")],
        "src_file string, category string, team string",
    )
    owners = audit.resolve_owners(sources, ["category", "team"])
    got = {(r.category, r.team): tuple(r)[2:] for r in audit.surplus_by_owner(groups, owners, ["category", "team"]).collect()}
    # a.log and "A.LOG " both belong to (web, x); b.log's entries conflict and (app, null) sorts first; c.log is unknown
    assert got == {
        ("web", "x"): (2, 2, 3, 0.6),
        ("app", None): (1, 1, 1, 0.2),
        (None, None): (1, 1, 1, 0.2),
    }


def test_category_surplus_sums_to_audit_total(spark, sf001):
    by_category = plans.duplicate_audit_by_category(spark, sf001).collect()
    total = [r for r in plans.duplicate_log_audit(spark, sf001).collect() if r.is_total][0]
    assert sum(r.surplus for r in by_category) == total.surplus
    assert sum(r.dup_groups for r in by_category) == total.dup_groups
    assert abs(sum(r.surplus_share for r in by_category) - 1.0) < 1e-9
