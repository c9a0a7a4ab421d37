"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from lakemirror.frames import create_local_df

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouü"]
_WORDS = [first + second for first in _SYLLABLES for second in _SYLLABLES[:30]]
_WORD_WEIGHTS = [1 / rank for rank in range(2, len(_WORDS) + 2)]


def generate_words(rng: random.Random, length: int) -> list[str]:
    """Sample ``length`` words from a Zipf-like distribution."""
    return rng.choices(_WORDS, _WORD_WEIGHTS, k=length)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | Sequence[str] | None]
) -> DataFrame:
    """Build a documents DataFrame from strings or word lists, with IDs starting at 0."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return create_local_df(
        spark, enumerate(joined_texts), "doc_id bigint, text string"
    ).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(words: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def load_sample_rows(data_dir: str, table: str) -> dict[int, dict]:
    """Load a sample table's rows, keyed by the first column."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {next(iter(row.values())): row for row in rows}
