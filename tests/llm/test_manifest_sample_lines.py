"""The hash tree, the importance sample and the removal of shared lines against plain Python versions."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from logsift.llm import importance, jobs, merkle, repeated_lines

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, line STRING, place INT"
FOOTER = "Subscribe to our newsletter for more stories like this"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one source much larger than a block of the tree, shared lines, nulls and odd texts."""
    rng = random.Random(4)
    words = "alpha beta gamma delta epsilon zeta Köln 漢字 model token".split()
    out = []
    for i in range(900):
        lines = [" ".join(rng.choices(words, k=rng.randrange(9))) for _ in range(rng.randrange(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randrange(len(lines) + 1), rng.choice([FOOTER, f"\t{FOOTER.upper()}  "]))
        if i % 300 < 4:
            lines.append("a line of over forty characters in only four documents" + "!" * (i // 300))
        out.append((i * i - 5000, "\n".join(lines), "en", rng.choice(["a", "a", "a", "a", "a", "a", "a", "b", "ü", None]), i))
    out += [(-1, None, None, None, None), (-2, "", "en", "lone", 0), (-3, "\n\n", None, "b", 2)]
    out += [(-4, "\n".join([FOOTER, "x"] * 4000), "en", "b", 1), (2**62, FOOTER + "\n" + FOOTER, "de", "a", None)]
    return [(*r, "clash", 7) for r in out]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "token model token"), (2, None)], "item_id INT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def beside(levels, i):
    out = []
    for nodes in levels[:-1]:
        first = i - i % 3
        out.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
        i //= 3
    return out


def test_proofs_of_every_document(spark, rows, tables):
    def leaf(r, text):
        values = (r[0], r[3], r[2], r[4], text)
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        groups[r[3]].append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r, r[1]) for r in groups[g]]) for g in order}
    top = tree([trees[g][-1][0] for g in order])
    expected = {}
    for at, g in enumerate(order):
        for i, r in enumerate(groups[g]):
            path = beside(trees[g], i) + beside(top, at)
            text = r[1].replace("\n", "") if r[1] is not None and crc32(str(r[0]).encode()) % 2 == 0 else r[1]
            node = leaf(r, text)
            for left, right in path:
                node = digest(left, node, right)
            proof = digest(*(x for step in path for x in step))
            expected[r[0]] = (leaf(r, r[1]), trees[g][-1][0], top[-1][0], proof, node, node == top[-1][0])
    got = jobs.merkle_proofs(spark, tables).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == expected and len(got) == len(rows)
    assert 300 < sum(not r.verified for r in got) < len(rows)


def test_tree_over_several_rounds_of_blocks(spark):
    """With runs of two, a block reduces 64 nodes, so 4,210 rows take three rounds."""
    rows = spark.range(-10, 4200).selectExpr("id * 3 AS doc_id", "'s' AS source", "sha2(string(id), 256) AS node")
    got = merkle.merkle_manifest(spark, rows, rows["node"], fan_out=2)
    nodes = [digest(str(i)) for i in range(-10, 4200)]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    checked = got.select("doc_id", "root", merkle.folded("leaf", "path").alias("folded")).collect()
    assert len(checked) == 4210 and {(r.root, r.folded) for r in checked} == {(nodes[0], nodes[0])}


def test_repeated_and_missing_ids_in_a_tree(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (2, "a", "other"), (None, "a", "z"), (None, "only", "z")]
    df = spark.createDataFrame(rows, "doc_id INT, source STRING, text STRING")
    got = merkle.merkle_manifest(spark, df, merkle.digest(df["text"]), {"text": df["text"]})
    got = got.select("doc_id", "text", (merkle.folded("leaf", "path") == got["root"]).alias("fits")).collect()
    fits = Counter((r.doc_id, r.fits) for r in got)
    assert fits == {(1, True): 2, (2, True): 1, (2, False): 1, (None, None): 2}
    assert merkle.merkle_manifest(spark, df.limit(0), merkle.digest(df["text"])).count() == 0


def test_ranks_of_every_document(spark, rows, tables):
    def buckets(text):
        return [crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))]

    found = {r[0]: buckets(r[1]) for r in rows}
    s, t = Counter(b for bs in found.values() for b in bs), Counter(buckets("token model token"))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected = {}
    for i, bs in found.items():
        h, weight = int(digest(f"2024:{i}")[:8], 16), sum(map(gain, bs))
        expected[i] = [len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, v in expected.items() if v[0] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[: 10 * len(able) // 100], 1):
        expected[i][3] = rank
    got = jobs.importance_ranks(spark, tables).collect()
    assert {r.doc_id: list(r[1:]) for r in got} == expected and len(got) == len(rows)
    assert sum(r.rank is not None for r in got) > 5


def test_longer_runs_repeated_rows_and_empty_tables(spark):
    runs = importance.hashed_runs(spark.createDataFrame([("b-C a",), (None,)], "text STRING"), {}, "text", 3, 2**31).collect()
    codes = [crc32(f) % 2**31 for f in (b"b", b"c", b"a", b"b c", b"c a", b"b c a")]
    assert [(r.n_words, r.buckets) for r in runs] == [(3, b"".join(c.to_bytes(4, "little") for c in codes)), (0, b"")]
    rows = [(1, "one two " * 20), (1, "one two " * 20), (None, "one two " * 20), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING")
    ranks = lambda d, t: sorted((str(r.doc_id), r.rank) for r in importance.importance_sample(spark, d, t, percent=100).collect() if r.rank)
    assert ranks(docs, docs.limit(0)) == [("1", 1), ("1", 2)]
    assert ranks(docs.limit(0), docs) == []


def without_shared_lines(rows):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)
    held = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if len(key(line)) >= 40 and r[0] is not None:
                held[key(line)].add(r[0])
    keeper = {k: max(ids) for k, ids in held.items() if len(ids) >= 5}
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if r[0] is None or keeper.get(key(x), r[0]) == r[0]]
        yield r[0], "\n".join(kept), len(lines), len(lines) - len(kept)


def test_shared_lines_of_every_document(spark, rows, tables):
    expected = {i: (n, dropped, digest(text)) for i, text, n, dropped in without_shared_lines(rows)}
    got = jobs.unrepeated_lines(spark, tables).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == expected and len(got) == len(rows)
    assert sum(r.n_dropped for r in got) > 4200


def test_shared_lines_with_repeated_and_missing_ids(spark):
    long = "x" * 40
    rows = [(1, f"{long}\na"), (1, f"b\n{long}"), (1, f"b\n{long}"), (2, long), (3, f"{long}\n"), (4, long), (None, long), (5, f" {long}\n{long}")]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING")
    got = repeated_lines.drop_repeated_lines(spark, docs).collect()
    assert Counter(map(tuple, got)) == Counter(without_shared_lines(rows))
    assert repeated_lines.drop_repeated_lines(spark, docs.limit(0)).count() == 0
