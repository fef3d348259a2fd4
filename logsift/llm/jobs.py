"""The operators of this package applied to the tables of a folder, with production parameters.

Each job takes a session and the folder and covers the whole table.  Where an operator returns texts,
spans or token ids, the job reduces them to counts and digests that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import (
    byte_pairs, importance, language_model, licenses, merkle, mixing, personal_data, quality, repeated_lines, simhash, top_k, toxicity,
    url_filter,
)
from logsift.session import prepare
from logsift.sources.tables import table_path

RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(data_dir, name))


def id_part(parts: int) -> F.Column:
    """Which of ``parts`` a document belongs to, by the CRC-32 of its id as text; 0-based, null ids in none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in the order and as often as the target mix of sources uses it."""
    return mixing.mixed_documents(spark, table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(spark, table(spark, data_dir, "pages"), RULES)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(spark, table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.license_notices(table(spark, data_dir, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.place").alias("first_word"), F.array_max("phrases.place").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "notices.label").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.when(F.size("phrases") > 0, 1.0).otherwise(0.0)).alias("score"),
        "notices",
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one id in seven is held out from learning."""
    held_out = F.coalesce(id_part(7) == 2, F.lit(False))
    scores = language_model.token_scores(spark, table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; the digest covers identifiers as written."""
    found = personal_data.personal_data(table(spark, data_dir, "documents"))
    plain = F.filter("found", lambda s: s["plain"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined("found").alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one id in five is held out from learning."""
    docs, held_out = table(spark, data_dir, "documents"), F.coalesce(id_part(5) == 0, F.lit(False))
    model = toxicity.toxicity_model(docs, table(spark, data_dir, "labels"), ~held_out)
    scores = toxicity.toxicity_scores(spark, docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_k.nearest(spark, table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return digests(byte_pairs.byte_pair_tokens(spark, table(spark, data_dir, "documents"), ranks))


def digests(coded: DataFrame) -> DataFrame:
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_verdicts(spark, table(spark, data_dir, "documents"))


def merkle_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the hash tree of the table, checked against a copy in which half have lost their line ends."""
    digest = lambda text: merkle.digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    copied = F.when(id_part(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = merkle.merkle_manifest(spark, table(spark, data_dir, "documents"), digest(F.col("text")), {"copied": digest(copied)})
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    checked = proofs.withColumn("folded_root", merkle.folded("copied", "path"))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside.cast("binary"), 256).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents whose words are most like those of the benchmark texts, ranked."""
    return importance.importance_sample(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long lines that five or more documents share, as a digest."""
    kept = repeated_lines.drop_repeated_lines(spark, table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
