"""Test the Jaccard similarity join against a brute-force comparison of all document pairs."""

import random
from itertools import combinations

import pytest

from lakemirror.frames import create_local_df
from lakemirror.llm import plans
from lakemirror.llm.components import connected_components
from lakemirror.llm.near_duplicates import drop_near_duplicates, near_duplicates
from lakemirror.llm.set_blocks import TileSize, link_blocks
from lakemirror.llm.set_join import SetJoinConfig, optimal_size_boundary
from lakemirror.llm.tables import scratch
from lakemirror.plans.result_sql import load_result_statements
from tests.builders import collect_sorted_rows
from tests.duck import assert_matches_sql
from tests.llm.corpus import make_documents_df, generate_words, build_shingles


def _generate_near_duplicates(seed):
    """Generate repeatedly edited texts of varied lengths whose matches form chains and cliques."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_words(rng, 30)
    for length in (3, 8, 12, 20, 28, 35, 50, 120):
        variants = [generate_words(rng, length) + rng.choice([[], boilerplate])]
        for _ in range(25):
            edited = list(rng.choice(variants))
            pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(4))
            variants.append(edited)
        texts += [
            *variants,
            generate_words(rng, length) + boilerplate,
            generate_words(rng, 200),
        ]
    rng.shuffle(texts)
    return texts


def _brute_force_clusters(texts, threshold_percent):
    shingles = [build_shingles(words) for words in texts]
    clusters = [{i} for i in range(len(shingles))]
    degrees = [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return [
        (i, len(shingles[i]), min(cluster), degrees[i], i == min(cluster))
        for i, cluster in enumerate(clusters)
    ]


@pytest.mark.parametrize(
    "join",
    [
        SetJoinConfig(),
        SetJoinConfig(boundary=0, tile=TileSize(sets=4)),
        SetJoinConfig(boundary=25, tile=TileSize(elements=300)),
        SetJoinConfig(boundary=1000),
        SetJoinConfig(percent=40),
    ],
    ids=["by_cost", "all_heavy", "mixed", "all_light", "low_threshold"],
)
def test_clusters_and_degrees_match_brute_force(spark, join):
    texts = _generate_near_duplicates(seed=1)
    result_df = near_duplicates(make_documents_df(spark, texts), join=join)
    assert collect_sorted_rows(result_df) == _brute_force_clusters(texts, join.percent)


def test_templated_document_clusters_match_brute_force(spark):
    rng = random.Random(2)
    template = generate_words(rng, 34)
    omitted_template = generate_words(rng, 34)
    texts = [template] + [
        words + [f"own{length}_{variant_id}"] * length
        for words in (template, omitted_template)
        for length in (1, 8, 20)
        for variant_id in (1, 2, 3, 3)
    ]
    assert collect_sorted_rows(
        near_duplicates(make_documents_df(spark, texts))
    ) == _brute_force_clusters(texts, 75)


def test_large_cluster_with_dense_core_and_sparse_periphery_matches_brute_force(spark):
    rng = random.Random(3)
    base_words = generate_words(rng, 150)
    replacement_words = generate_words(rng, 3)
    texts = []
    for num_edits in [1, 2, 2, 3, 6] * 60:
        substitutions = {
            rng.randrange(150): rng.choice(replacement_words) for _ in range(num_edits)
        }
        texts.append(
            [substitutions.get(pos, word) for pos, word in enumerate(base_words)]
        )
    result_df = near_duplicates(
        make_documents_df(spark, texts), join=SetJoinConfig(tile=TileSize(sets=32))
    )
    assert collect_sorted_rows(result_df) == _brute_force_clusters(texts, 75)


def test_counts_clique_edges_without_tiling(spark):
    leave_one_out_expr = "array_remove(sequence(0L, 99L), id) as shared"
    sets_df = spark.range(100).selectExpr(
        "id as set_id", "2L as weight", "99L as size", leave_one_out_expr
    )
    members_df = sets_df.selectExpr("0L as block", "set_id", "size")
    with scratch(spark, "test") as store:
        actual = collect_sorted_rows(
            link_blocks(sets_df, members_df, 75, TileSize(sets=4), store)
        )
    assert actual == [(set_id, 0, 198) for set_id in range(100)]


def test_threshold_is_inclusive_and_only_ascii_case_is_ignored(spark):
    texts = ["a b c d e f g", "A\tB c d e f g h", "a b c d e f", "É", "é", " ", " "]
    assert collect_sorted_rows(
        near_duplicates(make_documents_df(spark, texts)), "doc_id", "component_id"
    ) == [
        *((0, 0), (1, 0)),
        *((n, n) for n in range(2, 7)),
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (7, "a"),
        (7, "a"),
        (7, "b"),
        (9, "b"),
        (None, "c"),
        (None, "C"),
    ]
    docs_df = create_local_df(
        spark, [*rows, (1, None), (1, None)], "doc_id bigint, text string"
    )
    retained_rows = collect_sorted_rows(
        drop_near_duplicates(docs_df), "doc_id", "lower(text)"
    )
    assert retained_rows == [(None, "c"), (1, None), (1, None), (7, "a"), (7, "b")]


def test_size_boundary_depends_on_scan_cost(spark):
    def compute_boundary(*set_stats, total_sets=10**9):
        ranked_df = create_local_df(
            spark, set_stats, "size int, spare int, list_entries int"
        )
        return optimal_size_boundary(ranked_df, total_sets)

    assert compute_boundary((10, 2, 6), (400, 100, 200)) == 0
    assert compute_boundary((10, 2, 50_000), (400, 100, 200)) == 10
    assert compute_boundary((10, 2, 6), (400, 100, 5_000_000)) == 400
    assert compute_boundary((10, 2, 6), (400, 100, 5_000_000), total_sets=50_000) == 0


def test_long_chain_becomes_one_component(spark):
    nodes = random.Random(1).sample(range(1, 300), 299)
    edges_df = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (500, 501), (0, 0)], "a bigint, b bigint"
    )
    with scratch(spark, "test") as store:
        actual = collect_sorted_rows(connected_components(edges_df, store))
    assert actual == [*((node, 1) for node in range(1, 300)), (500, 500), (501, 500)]


def test_sample_clusters_match_reference_sql(spark, data_dir):
    query = load_result_statements(plans.SQL_FOLDER)["near_duplicate_groups"]
    assert_matches_sql(plans.near_duplicate_groups(spark, data_dir), query, data_dir)
