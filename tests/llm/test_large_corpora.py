"""Test that the fallback plans for findings too large to broadcast match the broadcast plans.

All credentials in this module are fake.
"""

import re

import pytest
from pyspark.sql.functions import col

from lakemirror.llm.credentials import scan_secrets
from lakemirror.llm.findings import join_findings
from lakemirror.llm.near_duplicates import drop_near_duplicates
from lakemirror.llm.plans import read_table
from lakemirror.llm.sanitisation import DisclosureConfig, sanitise
from lakemirror.operators.lookup import BROADCAST_BYTES_SETTING
from tests.builders import collect_sorted_rows
from tests.explain import get_query_plan
from tests.llm.corpus import collect_sorted_by_id


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a Spark session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_skewed_join_returns_each_row_once_with_its_finding(cramped):
    # A third of the rows share one hot key, and there are enough keys for some false positives
    # to pass the prefilter.
    key_expr = "case when id % 3 = 0 then 0 when id % 100 != 1 then id end as key"
    skewed_df = cramped.range(300_000).selectExpr("id", key_expr)
    findings_df = cramped.range(0, 300_000, 2).selectExpr("id as key", "-id as finding")
    joined_df = join_findings(skewed_df, findings_df, "key", col("id"))
    mismatch_count_expr = "count_if(not finding <=> if(key % 2 = 0, -key, null))"
    assert collect_sorted_rows(
        joined_df, "count(*)", "count(distinct id)", mismatch_count_expr
    ) == [(300_000, 300_000, 0)]


def test_sanitises_unsafe_common_terms_without_broadcast(spark, cramped, sample_tables):
    strict_config = DisclosureConfig(max_share=0.2, min_contexts=1)
    broadcast_rows, shuffle_rows = (
        collect_sorted_by_id(
            sanitise(
                read_table(session, f"{sample_tables}/sf0.001", "documents"),
                rule=strict_config,
            )
        )
        for session in (spark, cramped)
    )
    assert shuffle_rows == broadcast_rows
    assert {"generalised", "removed"} <= {
        span.kind for row in shuffle_rows for span in row.spans
    }


def test_drops_same_near_duplicates_with_and_without_broadcast(
    spark, cramped, data_dir
):
    def get_retained_ids(session):
        docs_df = read_table(session, data_dir, "documents")
        return collect_sorted_rows(
            drop_near_duplicates(docs_df.union(docs_df.where("doc_id % 7 = 0"))),
            "doc_id",
        )

    retained_ids = get_retained_ids(cramped)
    assert retained_ids == get_retained_ids(spark)
    assert len(set(retained_ids)) == len(retained_ids)


def test_secret_scan_stores_only_redacted_candidates_without_shuffling_other_rows(
    cramped, tmp_path
):
    texts = ["plain words", "token=abcdefgh", "user=ann pwd=abc"]
    docs_df = cramped.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    docs_df.write.parquet(str(tmp_path / "docs"))
    scanned_df = scan_secrets(cramped.read.parquet(str(tmp_path / "docs")))

    assert not re.search("Exchange|Join", get_query_plan(scanned_df))
    intermediate_files = [
        path for path in scanned_df.inputFiles() if str(tmp_path) not in path
    ]
    assert collect_sorted_rows(
        cramped.read.parquet(*intermediate_files).drop("kept", "spans")
    ) == [("[identifier] [password]",)]
    assert [row.clean_text for row in collect_sorted_by_id(scanned_df)][:2] == [
        "plain words",
        "[assign]",
    ]
