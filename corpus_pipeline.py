"""From raw documents to token ids for language-model training, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on everything the stage before it kept; its result is
written as Parquet and read again as the next stage's documents.  All stages but the last return the
columns of documents: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import byte_pairs, jobs, mixing, personal_data, simhash, toxicity
from logsift.sources.sinks import publish

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model trained on the labelled ones does not find toxic; null texts count as empty."""
    labels = jobs.table(spark, sf_dir, "labels")
    model = toxicity.toxicity_model(docs, labels, F.coalesce(jobs.id_part(5) != 0, F.lit(False)))
    scored = toxicity.toxicity_scores(spark, docs, model, {c: c for c in COLUMNS})
    return scored.where("score < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked by 4 bits or fewer.

    Texts without a word, null ones included, have the same fingerprint, so one of them stays.
    """
    return simhash.keep_one_of_each(spark, docs.select(*COLUMNS), shingle=4, radius=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers by their kind; null texts become empty."""
    masked = personal_data.mask_personal_data(docs, others=("doc_id", "lang", "source"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources' weights meet the target; none is left out, empty or not."""
    return mixing.mix_rows(spark, docs.select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number; null and empty texts have none."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)
    tokens = byte_pairs.byte_pair_tokens(spark, docs, ranks, decode=False)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_sources),
    ("encode as token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(spark, stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
