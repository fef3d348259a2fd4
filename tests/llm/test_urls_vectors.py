import math
import random

from logsift.llm import top_k, url_filter
from logsift.llm.jobs import RULES


def test_rules_and_parts_of_urls(spark):
    urls = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "ftp://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com?/de/": ("x.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "clash", 1.0) for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id INT, url STRING, host STRING, purity DOUBLE")
    found = url_filter.judge_urls(spark, pages, RULES).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == list(urls.values())[r.page_id]
    assert url_filter.judge_urls(spark, pages.limit(0), RULES).count() == 0


def test_templates_take_over_where_no_rule_fits(spark):
    rules = (url_filter.Rule("block", "bad.net", "/ads/1"), url_filter.Rule("allow", "bad.net", "/news/1"))
    urls = [f"http://bad.net/{part}/{n}" for part in ("ads", "news") for n in range(100, 300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING")
    found = url_filter.judge_urls(spark, pages, rules).collect()
    assert {(r.template, r.verdict) for r in found} == {("bad.net/ads/*", "block"), ("bad.net/news", "allow")}


def judged(spark, urls, *rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING")
    return {r.path: r.verdict for r in url_filter.judge_urls(spark, pages, rules).collect()}


def test_a_blocked_part_of_a_host_leaves_the_others_alone(spark):
    urls = [f"http://shop.com/{part}/{n}" for part in ("de", "en") for n in range(100)] + [f"http://shop.com/{n}" for n in range(40)]
    found = judged(spark, urls, url_filter.Rule("block", "com", "/de/"))
    assert {(path.startswith("/de/"), verdict) for path, verdict in found.items()} == {(True, "block"), (False, "allow")}


def test_templates_reach_as_deep_as_paths(spark):
    urls = [f"http://a.net/{n % 7}/x/*/{part}/{n}" for part in ("ads", "news") for n in range(100, 300)]
    rules = [url_filter.Rule("block", "a.net", f"/{n}/x/*/ads/1") for n in range(7)]
    found = judged(spark, urls, *rules)
    assert len(found) == 400
    assert {("/ads/" in path, verdict) for path, verdict in found.items()} == {(True, "block"), (False, "allow")}


def test_rules_that_only_block_leave_other_hosts_alone(spark):
    urls = [f"http://bad.net/{n}" for n in range(20)] + [f"http://host{n}.net/" for n in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING")
    found = url_filter.judge_urls(spark, pages, (url_filter.Rule("block", "bad.net", "/"),)).collect()
    assert {(r.host == "bad.net", r.verdict) for r in found} == {(True, "block"), (False, "allow")}


def test_nearest_equals_brute_force(spark):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 1) * (1 + i % 7) for _ in range(24)] for i in range(1500)] + [[0.5] * 24] * 40
    vectors += [None, [], [1.0, None], [float("nan")] * 24, [float("inf")], [2.0, -3.0]]
    rows = [(i, v, i) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, score INT")
    found = {}
    for r in top_k.nearest(spark, df, df["vec_id"] % 100 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: v for i, v in df.select("vec_id", top_k.whole_numbers(df["embedding"], 1024)).collect() if v is not None}
    assert set(whole) == {i for i in range(len(vectors)) if i not in (1540, 1542, 1543, 1544)}
    assert set(found) == {i for i in whole if i % 100 == 0}
    for query, best in found.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert sorted(best) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
    assert top_k.nearest(spark, df.limit(0), df["vec_id"] % 100 == 0).count() == 0


def test_queries_meet_only_blocks_that_are_long_enough(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VECTORS", 16)
    monkeypatch.setattr(top_k, "QUERIES", 4)
    compared = []

    def counted(asked, blocks, pairs=top_k.worth_comparing):
        met = pairs(asked, blocks)
        compared.append((met.count(), asked.count() * blocks.count()))
        return met

    monkeypatch.setattr(top_k, "worth_comparing", counted)
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 1) * 2 ** (i % 12) for _ in range(6)] for i in range(1200)} | {1200: [0.0] * 6, 1201: [1.0] * 6}
    df = spark.createDataFrame(list(vectors.items()), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = {}
    for r in top_k.nearest(spark, df, df["vec_id"] % 100 == 0, k=3).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    for query in range(0, 1201, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert sorted(found[query]) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:3])]
    assert 0 < compared[0][0] < compared[0][1] / 2


def test_copies_of_queries_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(top_k, "LANES", 4)
    blocks = spark.range(300).selectExpr("id AS block", "array(id) AS ids", "binary('') AS vectors", "1 AS width", "array(IF(id < 200, 1D, 9D)) AS lengths")
    asked = spark.range(3).selectExpr("id AS query_block", "array(1D) AS query_lengths", "array(double('-inf')) AS floor")
    met = top_k.worth_comparing(asked, blocks)
    assert met.select("query_block", "block").distinct().count() == met.count() == 900
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
