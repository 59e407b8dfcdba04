"""Prepares a document table for training, in five stages.

1. Toxic documents are dropped.
2. One document of each group of near duplicates stays, the one with the
   smallest id.
3. Documents that repeat benchmark passages are dropped.
4. Secrets in the remaining texts are masked.
5. The texts are encoded as token ids, and the ids decode to the same bytes.

Each stage is a function ``(spark, docs, folder)``. It gets the documents that
its predecessor kept, and all but the last return the same columns as they
got. Documents with a null text are clean and pass every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm import bpe, decontamination, jaccard, secrets, toxicity
from reelcount.llm.common import read
from reelcount.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = toxicity.fit_on_documents(spark, docs, folder)
    return docs.where(toxicity.score(spark, model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = jaccard.near_duplicates(docs)
    return docs.join(found.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = decontamination.contamination(docs, read(spark, folder, "benchmark"))
    return docs.join(found.where(decontamination.is_contaminated()).select("doc_id"), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    text = F.col("text")
    masked = secrets.redact(text, secrets.secret_spans(text, secrets.dismissal_levels(docs)))
    changed = docs.withColumn("text", masked)
    if "n_chars" in docs.columns:
        size = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, token_ids, n_tokens)``; fails if an encoded text does not decode to itself."""
    return bpe.encode(docs).select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mask_secrets", mask_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the document table; each stage's result is written once as a table."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
