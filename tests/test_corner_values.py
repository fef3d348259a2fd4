"""Values at which text, bins, slices and combiners are easily got wrong; all rows are made up for these tests."""

from pyspark.sql import functions as F

from logsift.functions.slices import SliceSpec
from logsift.operators import audit, charts, facets, udfs
from logsift.plans import files as plans
from logsift.plans import streams
from logsift.session import work_path
from logsift.sources import files
from logsift.streaming.topics import read_table_stream


def test_values_just_below_a_bin_edge(spark):
    values = spark.createDataFrame([(0,), (200_000,), (200_001,), (4_000_001,)], "x bigint")
    counts = {r.bin: r["count"] for r in charts.histogram(values, "x").collect() if r["count"]}
    assert counts == {0: 2, 1: 1, 19: 1}


def test_csv_keeps_every_text(spark):
    texts = [None, "", " a ", "a\nb", "a\r\nb", "\\N", "\\n", "\\", "\\s", '"', 'a,"b"', "\\\\N", "\t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = work_path(spark, "csv-texts")
    files.write_csv(rows, path)
    assert [r.text for r in files.read_csv(spark, path, "id int, text string").orderBy("id").collect()] == texts


def test_lines_keep_their_returns(spark):
    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("b",)], "line string")
    path = work_path(spark, "return-lines")
    files.write_lines(lines, "line", path, 2)
    assert sorted(r.line for r in files.read_lines(spark, path).collect()) == ["a\r", "a\r\r", "b"]
    assert {r.word: r["count"] for r in plans.word_count(spark, path).collect()} == {"a": 1, "a\r": 1, "b": 1}


def test_export_to_a_folder_given_as_a_uri(spark):
    folder = work_path(spark, "export")
    folder = folder if folder.startswith("file:") else "file://" + folder
    udfs.export_partitions(spark.range(50).repartition(4), folder)
    assert sorted(r.id for r in spark.read.json(folder).collect()) == list(range(50))


def test_combiner_that_passes_on_partial_results(spark):
    rows = spark.range(1000).select((F.col("id") % 10).alias("k"), F.col("id").alias("v")).repartition(2)
    sums = udfs.combine_by_key(
        rows, "k", "v", lambda v: (v,), lambda c, v: (c[0] + v,), lambda a, b: (a[0] + b[0],),
        lambda k, c: {"k": k, "total": c[0]}, "part bigint", "k bigint, total bigint", max_keys=3,
    )
    assert {r.k: r.total for r in sums.collect()} == {k: sum(range(k, 1000, 10)) for k in range(10)}


def test_piped_arguments_keep_their_spaces(spark):
    lines = spark.createDataFrame([("a b",), (None,), ("ab",)], "line string")
    assert [r.line for r in udfs.pipe_lines(lines.coalesce(1), "line", ["grep", "a b"]).collect()] == ["a b"]


def test_ranges_with_one_bound_or_no_interval(spark):
    rows = [("a", 1, 500), ("a", 1, 5_000), ("a", 1, 9_000), ("b", 2, 100), ("b", 2, 700)]
    records = spark.createDataFrame(rows, "src_file string, clf_id bigint, clf_utc_ms bigint")
    found = lambda spec: {(r.slice_start, r.slice_end, r.src_file, r.copies) for r in audit.duplicate_groups(records, spec).collect()}
    assert found(SliceSpec()) == {(None, None, "a", 3), (None, None, "b", 2)}
    assert found(SliceSpec(start=500)) == {(500, None, "a", 3)}
    assert found(SliceSpec(10_000, end=700)) == {(0, 701, "b", 2)}


def test_facet_without_a_size(spark):
    terms = spark.createDataFrame([(t,) for t in "aabbbcd"], "term string")
    rows = facets.terms(terms, "term", size=None).collect()
    assert sorted((r["rank"], r.term, r.doc_count, r.other_doc_count) for r in rows) == [
        (1, "b", 3, 0), (2, "a", 2, 0), (3, "c", 1, 0), (4, "d", 1, 0),
    ]


def test_late_redeliveries_survive_a_restart(spark):
    hour = 3_600_000
    schema = "src_file string, clf_id bigint, clf_utc_ms bigint, ingested_at timestamp_ntz"
    path, root = work_path(spark, "late-records"), work_path(spark, "late-audit")

    def arrive(rows):
        stamped = [(s, i, t, t + delay) for s, i, t, delay in rows]
        frame = spark.createDataFrame(stamped, "src_file string, clf_id bigint, clf_utc_ms bigint, at bigint")
        frame.withColumn("ingested_at", F.timestamp_millis("at").cast("timestamp_ntz")).drop("at").coalesce(1).write.mode("append").parquet(path)
        return {tuple(r) for r in streams.late_redeliveries(spark, read_table_stream(spark, path, schema), root).collect()}

    first = [("a", 1, 0, 0), ("a", 1, 5, 0), ("b", 2, hour, 2 * hour + 1)]
    assert arrive(first) == {(0, hour, "a", 1, 2, 0)}
    second = [("a", 1, 9, 3 * hour), ("b", 2, hour, 9 * hour), ("c", 3, 7, 2 * hour), ("c", 3, 7, 2 * hour)]
    assert arrive(second) == {(0, hour, "a", 1, 3, 1), (hour, 2 * hour, "b", 2, 2, 1), (0, hour, "c", 3, 2, 0)}
