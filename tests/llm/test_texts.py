"""Operators on small made-up rows: odd texts, repeated rows, empty tables and columns with clashing names."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logsift.llm import byte_pairs, language_model, licenses, mixing, personal_data, quality, simhash, toxicity

ODD = [
    (1, "The cat sat on the mat and the dog ran off to the woods again", "en", "a", 5),
    (2, None, None, None, None),
    (3, "", "en", "b", 0),
    (4, " \t\n ", "xx", "b", 4),
    (None, "a text without an id but with ten words in it", "en", "a", 9),
    (5, "word " * 30_000, "en", "a", 1),
    (6, "ünïcode — 漢字 \U0001f642 z", "de", "c", 2),
    (6, "ünïcode — 漢字 \U0001f642 z", "de", "c", 2),
]
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, score INT"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(n))


def test_covering_masks_leave_out_any_four_bits():
    masks = simhash.covering_masks(4)
    rng = random.Random(1)
    for _ in range(3000):
        bits = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(not m & bits for m in masks)


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = words(rng, 150).split()
        for _ in range(8):
            copy = list(base)
            copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0], "", "one two", "One  TWO"]
    rows = simhash.simhash_groups(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")).collect()

    def plain(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        lowest = [min(lowest[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {
        i: (prints[i], lowest[i]) for i in range(len(texts))
    }
    assert 12 < len(set(lowest)) < 90


def test_dense_buckets_are_compared_in_blocks(spark):
    rng = random.Random(3)
    values = list({simhash.signed(sum(1 << b for b in rng.sample(range(64), 2))) for _ in range(300)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint BIGINT")
    links = simhash.near_links(spark, prints, 4, block=32).collect()
    reached, front = {values[0]}, {values[0]}
    near = {v: set() for v in values}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    while front:
        front = {n for v in front for n in near[v]} - reached
        reached |= front
    assert reached == set(values)


def test_simhash_of_odd_rows(spark, odd_docs, no_docs):
    rows = simhash.simhash_groups(spark, odd_docs).collect()
    assert len(rows) == len(ODD)
    empty = {r.doc_id: r for r in rows if r.doc_id in (2, 3, 4)}
    assert {(r.fingerprint, r.component_id) for r in empty.values()} == {(0, 2)}
    kept = simhash.keep_one_of_each(spark, odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 5, 6, None]
    assert simhash.simhash_groups(spark, no_docs).count() == 0
    assert simhash.keep_one_of_each(spark, no_docs).count() == 0


def test_licenses(spark, odd_docs, no_docs):
    assert licenses.license_notices(no_docs).count() == 0
    assert licenses.license_notices(odd_docs).where("size(notices) > 0 OR size(phrases) > 0").count() == 0
    text = "Some words first. Released under the MIT License. CC-BY cc by by; all RIGHTS reserved"
    row = licenses.license_notices(spark.createDataFrame([(1, text)], "doc_id INT, text STRING")).first()
    assert row.n_words == 16
    assert [(p.place, p.label) for p in row.phrases] == [(8, "cc-by"), (10, "cc-by"), (13, "reserved")]
    assert [(n.label, n.place, n.score) for n in row.notices] == [("mit", 3, 1.0), ("reserved", 13, 1.0)]


def test_position_decides_on_licenses():
    index = licenses.build_index()
    labels = lambda text: set(licenses.notices_in(index, licenses.words_of(text.encode())))
    assert labels("Our lawyers do not like the MIT License at all, and released a note under the title License.") == set()
    assert labels("software free associated obtaining MIT person charge granted free of charge documentation copy") == set()
    assert labels("Permission is herewith granted, free of charge, to all persons obtaining a copy of this software "
                  "and any associated documentation files (the Software), to deal in the Software without restriction") == {"mit"}
    for label, text, _ in licenses.TEMPLATES:
        assert label in labels(f"/* {text} */"), text


def test_licenses_equal_a_search_of_every_place():
    """Notices with words changed at random: the index finds what trying each template at each place finds."""
    rng, index = random.Random(5), licenses.build_index()
    vocabulary = sorted({w for t in index.templates for w in t.words})
    found_any = 0
    for _ in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(20))
        for template in rng.sample(index.templates, 2):
            words += [rng.choice(vocabulary) if rng.random() < 0.1 else w for w in template.words if rng.random() > 0.05]
        expected = {}
        for i, t in enumerate(index.templates):
            rare = {at for places in index.postings.values() for j, at in places if j == i}
            for start in range(-len(t.words), len(words)):
                stands = lambda at, shift: 0 <= start + at + shift < len(words) and words[start + at + shift] == t.words[at]
                near = {at for at in rare if any(stands(at, d) for d in range(-t.slack, t.slack + 1))}
                if len(near) > 1 and any(stands(at, 0) for at in rare):
                    score = licenses.score_at(t, words, start)
                    if score >= licenses.LEAST_SCORE:
                        expected[t.label] = min(expected.get(t.label, (0, 0)), (-score, max(start, 0)))
        assert licenses.notices_in(index, words) == {k: (-s, place) for k, (s, place) in expected.items()}
        found_any += bool(expected)
    assert found_any > 100


def test_personal_data_as_written_and_disguised():
    # All addresses and numbers here are made up for the test.
    text = "a@b.c.d x.y@z 1.2.3.4; 300.1.1.1; 4111 1111 1111 1111; 4111111111111112; +1 (555) 010-9999 +12"
    assert [(k, text[a:b]) for k, a, b, _ in personal_data.spans_of(text)] == [
        ("email", "a@b.c.d"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    hidden = "write jo (at) mail [dot] org or jо@ex．com or plus one five five five zero one zero nine nine nine nine"
    assert [(k, hidden[a:b], plain) for k, a, b, plain in personal_data.spans_of(hidden)] == [
        ("email", "jo (at) mail [dot] org", False), ("email", "jо@ex．com", False),
        ("phone", "plus one five five five zero one zero nine nine nine nine", False),
    ]
    assert personal_data.spans_of("meet me at noon, one or two dot the line") == []
    assert personal_data.masked("to " + hidden[6:28] + "!") == "to <email>!"


@pytest.mark.parametrize("kind, hidden", [
    # All addresses and numbers here are made up for the test.
    ("ip", "192 dot 168 dot 0 dot 1"),
    ("ip", "one nine two dot one six eight dot zero dot one"),
    ("ip", "192 dot One-Six-Eight [dot] 0.one"),
    ("phone", "+1 555 zero one four seven six"),
    ("phone", "plus 1 555 010 nine nine nine nine"),
    ("phone", "plus one, five five five, zero one zero, nine nine nine nine"),
    ("card", "four one one one, " + "one one one one, " * 2 + "one one one one"),
    ("email", "jo at mail7 dot x dot org"),
    ("phone", "plus vier neun drei null fünf fünf fünf null eins zwo drei"),
    ("email", "jo klammeraffe mail punkt org"),
    ("phone", "plus trois trois, zéro un, deux quatre, cinq six, sept huit neuf"),
    ("email", "jo (arobase) mail point org"),
    ("phone", "más tres cuatro cinco cinco cinco cero uno dos siete ocho nueve"),
    ("phone", "más 34 555 cero uno dos siete"),
    ("email", "jo arroba mail punto org"),
    ("ip", "uno nueve dos punto 168 punto cero punto seis"),
    ("email", "\U0001d423\U0001d428@\U0001d426ail.org"),
])
def test_personal_data_spelled_in_parts(kind, hidden):
    text = f"It is {hidden}; one of two, or three."
    assert [(k, text[a:b], plain) for k, a, b, plain in personal_data.spans_of(text)] == [(kind, hidden, False)]
    assert personal_data.masked(text) == f"It is <{kind}>; one of two, or three."


@pytest.mark.parametrize("text", ["one, two, three, four, five, six, seven, eight, nine", "3 dot 5 or one dot two dot three", "300 dot 1 dot 1 dot 1", "plus one or two",
    "ein Punkt, zwei Punkte, drei vier", "un point de plus, un deux trois", "dos o tres más, uno a uno"])
def test_counting_in_words_is_no_personal_data(text):
    assert personal_data.spans_of(text) == []


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1 " * 100_000])
def test_personal_data_in_very_long_runs(text):
    assert personal_data.spans_of(text + " x@y.z")[0][0] == "email" or "@" in text or text[0] in "1+"


def test_personal_data_of_odd_rows(odd_docs, no_docs):
    assert personal_data.personal_data(odd_docs).where("size(found) > 0").count() == 0
    assert personal_data.personal_data(odd_docs).count() == len(ODD)
    assert personal_data.personal_data(no_docs).count() == 0
    same = personal_data.mask_personal_data(odd_docs, others=("doc_id",)).collect()
    assert Counter((r.doc_id, r.text) for r in same) == Counter((r[0], r[1] or "") for r in ODD)


def test_byte_pairs_equal_the_library(spark, odd_docs, no_docs, rank_path):
    tiktoken = pytest.importorskip("tiktoken")
    rng = random.Random(4)
    signs = "ab'sdt re  \n\n\t漢字éñ½²٣१\x1c\x85\xa0　\U0001f642éIⅣ_-.,0123"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(400)] + ["a" * 2000, "it's  two\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").union(odd_docs.select("doc_id", "text"))
    rows = byte_pairs.byte_pair_tokens(spark, docs, rank_path).collect()
    with open(rank_path, "rb") as file:
        ranks = byte_pairs.Coder(file.read()).ranks
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    expected = texts + [r[1] or "" for r in ODD]
    assert [r.ids for r in rows] == [library.encode_ordinary(t) for t in expected]
    assert [bytes(r.decoded).decode() for r in rows] == expected
    assert byte_pairs.byte_pair_tokens(spark, no_docs, rank_path).count() == 0
    only_ids = byte_pairs.byte_pair_tokens(spark, docs, rank_path, decode=False)
    assert only_ids.columns == ["doc_id", "ids"] and [r.ids for r in only_ids.collect()] == [r.ids for r in rows]


def test_byte_pairs_do_not_depend_on_remembered_words(rank_path, monkeypatch):
    with open(rank_path, "rb") as file:
        ranks = file.read()
    rng = random.Random(8)
    texts = [words(rng, 30) for _ in range(60)]
    expected = [ids.tolist() for ids in byte_pairs.Coder(ranks).encode(texts)]
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20)
    forgetful = byte_pairs.Coder(ranks)
    assert [forgetful.encode([t])[0].tolist() for t in texts] == expected
    assert len(forgetful.words) < 60


def test_mixing_meets_weights_and_budget(spark, odd_docs, no_docs):
    rng = random.Random(5)
    docs = [(i, words(rng, rng.randrange(1, 40)), "big" if i % 10 else f"small{i % 30}") for i in range(3000)]
    df = spark.createDataFrame(docs, "doc_id INT, text STRING, source STRING")
    tokens = {s: sum(len(t.split()) + 1 for _, t, x in docs if x == s) for s in ("big", "small0", "small10", "small20")}
    target = mixing.Target(entropy=0.9, repeats=3.0)
    rows = mixing.mixed_documents(spark, df, target).collect()
    assert {r.doc_id for r in rows} == set(range(3000))
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    dealt = Counter()
    for r in rows:
        dealt[r.source] += r.n_tokens
    for r in rows:
        assert abs(dealt[r.source] / sum(dealt.values()) - r.weight) < 0.01
    seen = {s: dealt[s] / tokens[s] for s in tokens}
    assert seen["big"] == 1 and max(seen.values()) <= 3.05
    half = mixing.mixed_documents(spark, df, mixing.Target(entropy=0, budget=sum(tokens.values()) // 2)).agg(F.sum("n_tokens")).first()[0]
    assert abs(half - sum(tokens.values()) / 2) < 200
    assert mixing.mixed_documents(spark, no_docs).count() == 0
    assert {r.doc_id for r in mixing.mix_rows(spark, odd_docs).collect()} == {r[0] for r in ODD}


def test_language_model_counts_and_normalises(spark, odd_docs, no_docs):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["la le", "der die", "the of"]).split()[i % 2] for i in range(60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").union(odd_docs.select("doc_id", "text"))
    rows = language_model.token_scores(spark, docs, F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))).collect()
    counts = Counter(w for i, t in [*enumerate(texts), *[r[:2] for r in ODD]] if i is not None and i % 5 for w in [*(t or "").lower().split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts) + len(ODD)
    by_text = {(r.doc_id, r.n_tokens): r for r in rows}
    for i, text in [(7, texts[7]), (10, texts[10]), (None, ODD[4][1])]:
        own = [*text.lower().split(), "\n"]
        row = by_text[i, len(own)]
        assert row.n_known == sum(counts[w] > 0 for w in own) and row.train_tokens == total
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    assert language_model.token_scores(spark, no_docs, F.lit(True)).count() == 0
    assert language_model.token_scores(spark, odd_docs, F.lit(False)).where("n_known > 0 OR train_tokens > 0").count() == 0


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(7)
    model = language_model.Model.start(np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    model.values += rng.normal(0, 0.3, len(model.values))
    two_before, before = model.scores()
    totals = language_model.log_totals(two_before, before)
    for a, b in [(0, 0), (3, 500), (511, 17)]:
        assert np.exp(two_before[a] + before[b] - totals[a, b]).sum() == pytest.approx(1, abs=1e-3)


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    # Invented words mark the texts to be found.
    rng = random.Random(8)
    texts = [(i, words(rng, 60) + (" zorkish vrumpel " if i % 3 == 0 else " ") + words(rng, 20)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (9999, 1), (5, None)], "doc_id BIGINT, toxic INT")
    model = toxicity.toxicity_model(docs, labels, F.col("doc_id") < 450)
    rows = toxicity.toxicity_scores(spark, docs.where("doc_id >= 450"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows) >= 0.97 * len(rows)
    assert toxicity.toxicity_scores(spark, odd_docs, model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert toxicity.toxicity_scores(spark, no_docs, model).count() == 0
    untaught = toxicity.toxicity_model(no_docs, labels, F.lit(True))
    assert toxicity.toxicity_scores(spark, odd_docs, untaught).where("score < 0.5").count() == len(ODD)


def test_quality_counts_equal_brute_force(spark, no_docs):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) + rng.choice(["", "\nx y\nx y\n \n ", "#$ 漢 &"]) for _ in range(200)]
    rows = [(i, t, "en", None, None) for i, t in enumerate(texts)] + [(1000 + i, *r[1:]) for i, r in enumerate(ODD)]
    found = {r.doc_id: r for r in quality.quality_verdicts(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert not (r.kept and r.base_failed)
    assert quality.quality_verdicts(spark, no_docs).count() == 0


def test_quality_rejects_text_unlike_its_language(spark):
    rng = random.Random(10)
    common = quality.COMMON["en"]
    prose = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else words(rng, 1) for _ in range(200))
    rows = [(i, prose(), "en", None, None) for i in range(60)] + [(99, " | ".join(words(rng, 1).upper() for _ in range(200)), "en", None, None)]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(99) and all(kept.values())


@pytest.mark.parametrize("n_long", [60, 0])
def test_quality_judges_short_texts_with_more_room(spark, n_long):
    rng = random.Random(11)
    common = quality.COMMON["en"]
    prose = lambda n: " ".join(common[i // 2 % 10] if i % 2 else words(rng, 1) for i in range(n))
    # Deliberately spoilt texts, made up for the test.
    junk = lambda n: " ".join(words(rng, 1) + rng.choice(["###", "$$$", "&&&"]) for _ in range(n))
    clean = [prose(n) for n in [*range(12, 100, 2), *[200] * n_long]]
    rows = [(i, t, "en", None, None) for i, t in enumerate([*clean, *map(junk, (40, 60, 93, 99))])]
    found = quality.quality_verdicts(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == set(range(len(clean), len(rows)))
