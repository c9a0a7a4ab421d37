"""Predefined corpus pipelines, configured with their production parameters.

Each plan takes ``(spark, data_dir)`` and processes its entire input table. ``data_dir`` contains
the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables as Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from lakemirror.llm.credentials import STRONG_PARTS, scan_secrets
from lakemirror.llm.decontamination import find_contamination
from lakemirror.llm.near_duplicates import near_duplicates
from lakemirror.llm.packing import pack_sequences
from lakemirror.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from lakemirror.llm.quality import filter_quality
from lakemirror.llm.sanitisation import IDENTIFIERS, sanitise
from lakemirror.llm.token_counts import count_tokens, read_pieces
from lakemirror.llm.toxicity import score_toxicity, train_toxicity
from lakemirror.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    is_readable_html,
    classify_urls,
)
from lakemirror.sinks.files import HadoopFileSystem

# Contains a DuckDB query for each plan whose result can be fully expressed in SQL.
SQL_FOLDER = Path(__file__).parent / "sql"

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_TOKENIZER_FILE = "piece_bpe_32k.model"
# A single file below this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    first_file, *other_files = docs.inputFiles()
    if (
        other_files
        or HadoopFileSystem(spark, first_file).size(f"{data_dir}/documents.parquet")
        > _ROW_GROUP_BYTES
    ):
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out for toxicity evaluation."""
    return expr("coalesce(crc32(binary(string(doc_id))) % 3 = 1, false)")


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity training labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def load_tokenizer_pieces(tokenizer_dir: str | None = None) -> dict[str, float]:
    """Load the production tokenizer's pieces from ``tokenizer_dir`` or else ``$TOKENIZER_DIR``."""
    return read_pieces(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_documents(spark, data_dir)
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(read_documents(spark, data_dir), load_tokenizer_pieces())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, using page readability as the label for URL templates."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages.withColumn("is_good", is_readable_html(col("html"))), URL_RULES
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, ``kept`` flag and the learned rule that rejects it."""
    labels = read_table(spark, data_dir, "labels")
    verdicts, _ = filter_quality(read_documents(spark, data_dir), labels)
    return verdicts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and passages. Training excludes held-out labels."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(
        docs, train_toxicity(docs, toxicity_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_structs(col("passages"), "start", "end").alias("passages"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of PII and of the terms that would reveal it."""
    findings = sanitise(read_documents(spark, data_dir))
    return _span_report(findings, [kind.name for kind in IDENTIFIERS])


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every training sequence in the corpus to a bucket, batch and slot."""
    return pack_sequences(token_counts(spark, data_dir))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of secrets and their related credential parts."""
    findings = scan_secrets(read_documents(spark, data_dir))
    return _span_report(findings, [part.kind.name for part in STRONG_PARTS])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and max containment."""
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark_items).select(
        "doc_id",
        "contaminated",
        expr("bigint(cardinality(matches)) as n_items"),
        expr("coalesce(array_max(matches.containment), 0) as containment"),
        _format_structs(col("matches"), "item_id").alias("items"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it links to."""
    return near_duplicates(read_documents(spark, data_dir)).drop("is_representative")


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, joining ``fields`` with colons."""
    formatted = transform(
        structs, lambda item: concat_ws(":", *(item[name] for name in fields))
    )
    return array_join(formatted, ",")


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarise each document: counts per base kind, a base-span checksum and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            _format_structs(filter_spans(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(col("spans"), "kind", "start", "end").alias("spans"),
    )
