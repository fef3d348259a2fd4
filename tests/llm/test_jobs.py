"""Corpus jobs, whole, on a folder of made-up tables: what they report equals plain Python over the same texts."""

import base64
import os
import random
import re
from collections import Counter
from hashlib import sha256
from math import log10
from zlib import crc32

import pytest
import tiktoken
import xxhash

from logsift.llm import jobs

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up identifiers, right and wrong ones, and licence phrases in several spellings.
PIECES = [
    "mail jo.doe+x@mail.example.org now", "a@b", "x@y.z.", "@@a@b.co", "10.0.0.255", "999.1.1.1 then 1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
    "4111-1111-1111-1112", "+1 (555) 010-4477", "+12", "CC BY 4.0", "cc-by", "Gnu GENERAL public\nLicense", "All rights, reserved.", "all rights",
    "Köln 漢字 \U0001f642", "İstanbul ſet", "don't  stop\t\n", "x" * 300, "a b a b a b a b a b a b",
]
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, found STRING, ids INT, score DOUBLE"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    made = [" ".join(rng.choices(PIECES, k=rng.randrange(1, 9))) for _ in range(150)]
    made += [made[0], made[1] + " end", None, "", " \n ", "one two", "ONE  two", " ".join(PIECES) * 300]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 3 else None, "a", 1, "clash", 1, 0.5) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(0, 150, 2)], "doc_id BIGINT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_fingerprints_and_groups(spark, folder, texts):
    def fingerprint(text):
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j, q in prints.items() if (p ^ q).bit_count() <= 4) for i, p in prints.items()}
    assert by_id(jobs.simhash_groups(spark, folder), "fingerprint", "component_id") == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_licence_phrases(spark, folder, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    expected = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        places = [(k, label) for k in range(len(words)) for phrase, label in phrases.items() if tuple(words[k : k + len(phrase)]) == phrase]
        starts = [k for k, _ in places] or [None]
        expected[i] = (len(words), len(places), starts[0], starts[-1], ",".join(sorted({label for _, label in places})))
    scan = jobs.license_scan(spark, folder)
    assert by_id(scan, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    for base, labels, score in by_id(scan, "base_labels", "labels", "score").values():
        found = labels.split(",") if labels else []
        assert found == sorted(set(found)) and set(filter(None, base.split(","))) <= set(found) and 0 <= score <= 1


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


IDENTIFIERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text, digits: all(int(part) <= 255 for part in text.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda text, digits: 13 <= len(digits) <= 19 and luhn(digits)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def test_personal_data_as_written(spark, folder, texts):
    expected, written = {}, {}
    for i, text in texts.items():
        spans = [
            (kind, m.start(), m.end())
            for kind, (pattern, holds) in IDENTIFIERS.items()
            for m in re.finditer(pattern, text or "")
            if holds(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        count = Counter(kind for kind, *_ in spans)
        written[i] = {f"{kind}:{a}:{b}" for kind, a, b in spans}
        expected[i] = (*(count[kind] for kind in IDENTIFIERS), sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest())
    found = jobs.personal_data_spans(spark, folder)
    assert by_id(found, "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected
    for i, (spans,) in by_id(found, "spans").items():
        assert written[i] <= set(spans.split(","))


def test_token_digests(spark, folder, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    expected = {i: (len(own), digest(",".join(map(str, own))), digest(texts[i] or "")) for i, own in ids.items()}
    assert by_id(jobs.token_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_text_probabilities(spark, folder, texts):
    tokens = {i: [*WORD.findall((t or "").translate(ASCII_LOWER)), None] for i, t in texts.items()}
    held_out = {i: crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    n, v = counts.total(), len(counts)
    scores = jobs.text_probabilities(spark, folder)
    assert by_id(scores, "held_out", "n_tokens", "n_known", "train_tokens") == {
        i: (held_out[i], len(own), sum(t in counts for t in own), n) for i, own in tokens.items()
    }
    for i, (base, score) in by_id(scores, "base_score", "score").items():
        assert base == pytest.approx(sum(log10((counts[t] + 1) / (n + v + 1)) for t in tokens[i]))
        assert score < 0


def test_every_document_has_a_toxicity_score(spark, folder, texts):
    found = by_id(jobs.toxicity_scores(spark, folder), "held_out", "score", "predicted")
    assert found.keys() == texts.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == int(score >= 0.5)


def test_quality_and_mix_cover_every_document(spark, folder, texts):
    verdicts = by_id(jobs.quality_verdicts(spark, folder), "n_words", "base_failed", "kept")
    assert {i: v[0] for i, v in verdicts.items()} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert not any(failed and kept for _, failed, kept in verdicts.values())
    assert {r.doc_id for r in jobs.source_mix(spark, folder).select("doc_id").collect()} == texts.keys()
