"""Pipeline that turns raw documents into training batches.

The stages filter toxic documents, remove near-duplicates and drop documents contaminated with
benchmark items, in that order. The remaining documents have their secrets redacted and are packed
into batches.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels`` and ``benchmark``.
All stages except the last return only the ``documents`` columns. Null and empty texts pass every
filter unchanged and are packed as a single end token. Nulls in other columns are preserved, long
texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakemirror.llm.credentials import scan_secrets
from lakemirror.llm.decontamination import find_contamination
from lakemirror.llm.near_duplicates import drop_near_duplicates
from lakemirror.llm.packing import pack_sequences
from lakemirror.llm.plans import (
    DOCUMENT_COLUMNS,
    TOXICITY_THRESHOLD,
    read_documents,
    read_table,
    load_tokenizer_pieces,
    toxicity_labels,
)
from lakemirror.llm.tables import materialize
from lakemirror.llm.token_counts import count_tokens
from lakemirror.llm.toxicity import score_toxicity, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop all documents it flags."""
    model = train_toxicity(docs, toxicity_labels(spark, sf_dir))
    scored_df = score_toxicity(docs, model, keep=DOCUMENT_COLUMNS)
    return scored_df.where(col("score") < TOXICITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(docs, benchmark_df, keep=DOCUMENT_COLUMNS)
    return flagged_df.where("not contaminated").select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. No documents are dropped."""
    redacted_columns = {
        "text": expr("if(cardinality(spans) > 0, clean_text, text)"),
        "n_chars": expr("if(cardinality(spans) > 0, length(clean_text), n_chars)"),
    }
    return (
        scan_secrets(docs, keep=DOCUMENT_COLUMNS)
        .withColumns(redacted_columns)
        .select(*DOCUMENT_COLUMNS)
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and assign each a bucket, batch and slot."""
    return pack_sequences(count_tokens(docs, load_tokenizer_pieces()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
