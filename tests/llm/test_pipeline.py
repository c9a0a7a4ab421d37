"""End-to-end pipeline tests on the sample documents with injected test cases.

The injected toxic text and credentials are synthetic.
"""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from lakemirror.llm import plans
from lakemirror.llm.token_counts import count_tokens
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_words, load_sample_rows

_CLEAN, _COPY, _NEAR_COPY, _TOXIC, _LEAK, _SECRET = range(10**6, 10**6 + 6)


def test_pipeline_applies_filters_and_redaction_and_keeps_clean_documents(
    spark, data_dir, tmp_path
):
    rng = random.Random(1)
    clean, toxic, contaminated, secret = (
        " ".join(generate_words(rng, 150)) for _ in range(4)
    )
    injected_docs = {
        _CLEAN: clean,
        _COPY: clean,
        _NEAR_COPY: f"{clean} with a few more words",
        _TOXIC: f"you stupid idiot {toxic} pathetic worthless moron",
        _LEAK: f"{contaminated} {load_sample_rows(data_dir, 'benchmark')[0]['text']}",
        _SECRET: f"{secret} user=ann password=correct-horse",
    }
    sample_table = pq.read_table(f"{data_dir}/documents.parquet")
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()]
    combined_table = pa.concat_tables(
        [sample_table, pa.Table.from_pylist(rows, sample_table.schema)]
    )
    pq.write_table(combined_table, tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{data_dir}/{name}")

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = dict(
        collect_sorted_rows(packed_df.groupBy("doc_id").sum("n_tokens"))
    )

    assert token_counts.keys() & injected_docs.keys() == {_CLEAN, _SECRET}
    assert len(token_counts) > 0.7 * len(sample_table)
    redacted_df = make_documents_df(spark, [f"{secret} [identifier] [assign]"])
    assert (
        token_counts[_SECRET]
        == count_tokens(redacted_df, plans.load_tokenizer_pieces()).first().n_tokens + 1
    )


def test_redaction_updates_character_count(spark, data_dir):
    metadata_exprs = ("'en' as lang", "'a' as source", "length(text) as n_chars")
    docs_df = make_documents_df(spark, ["é token=abcdefgh"]).selectExpr(
        "*", *metadata_exprs
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, data_dir)
    assert collect_sorted_rows(redacted_df) == [(0, "é [assign]", "en", "a", 10)]
