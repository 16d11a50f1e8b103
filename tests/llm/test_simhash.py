import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from xxhash import xxh64_intdigest

from feedwright import SpecError
from feedwright.llm import jobs, simhash
from feedwright.llm.components import label_components
from feedwright.llm.hamming import MAX_RADIUS, link_fingerprints
from feedwright.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_columns = zip(*(f"{value:064b}" for value in hashes.elements()))
    return int(
        "".join(str(int(2 * bits.count("1") > len(shingles))) for bits in bit_columns)
        or "0",
        2,
    )


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def find_near_duplicate_groups(fingerprints, radius: int = 3) -> set[frozenset]:
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    )
    return reference_connected_components(fingerprints, edges)


def reference_result(rows) -> list[tuple]:
    fingerprinted = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    min_id_by_fingerprint = {}
    for group in find_near_duplicate_groups(
        [fingerprint for _, fingerprint in fingerprinted]
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprinted
            if fingerprint in group and doc_id is not None
        ]
        min_id_by_fingerprint |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, min_id_by_fingerprint[fingerprint])
        for doc_id, fingerprint in fingerprinted
    ]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "radius, variants_per_cell", [*product(range(MAX_RADIUS + 1), [10**6]), (3, 1000)]
)
def test_hamming_ball_components_match_all_pairs_comparison(
    spark, radius, variants_per_cell
):
    rng, fingerprints = random.Random(radius), {0, 1 << 63, (1 << 64) - 1}
    for _ in range(300):
        centre, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.choice([radius, radius + 1, radius // 2])
        )
        fingerprints |= {centre, centre ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(24, 40), 6)) for _ in range(150)
    }
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % (1 << 64), b % (1 << 64))
        for a, b in link_fingerprints(df, radius, variants_per_cell).collect()
    ]
    assert len(edges) == len(set(edges))
    assert reference_connected_components(
        fingerprints, edges
    ) == find_near_duplicate_groups(fingerprints, radius)


def test_dense_cluster_yields_linear_edge_count(spark):
    edges = link_fingerprints(spark.range(4096).toDF("fingerprint"), 3).collect()
    assert (
        len(edges) < 7 * 4096 and len({node for edge in edges for node in edge}) == 4096
    )


def test_labels_chain_and_star_components_exceeding_per_task_edge_limit(spark):
    edges = [
        *pairwise(range(60)),
        *((100, leaf) for leaf in range(101, 180)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    nodes_df = spark.range(310).toDF("node")
    components_df = label_components(
        nodes_df,
        spark.createDataFrame(edges, "a long, b long").repartition(4),
        links_at_once=12,
    )
    groups = components_df.groupBy("component").agg({"node": "collect_list"}).collect()
    assert {frozenset(group) for _, group in groups} == reference_connected_components(
        range(310), edges
    )


def test_edge_case_groups_match_brute_force(spark):
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert collect_row_counts(groups_df) == Counter(
        (doc_id, to_signed_int64(value), min_id)
        for doc_id, value, min_id in reference_result(EDGE_CASE_ROWS)
    )


def test_fingerprint_includes_all_shingle_batches(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    for n_words in range(30):
        assert simhash.fingerprint(
            generate_text(n_words, n_words).encode(), 3
        ) == reference_fingerprint(generate_text(n_words, n_words))


def test_deduplication_keeps_one_original_row_per_group(spark):
    text_a = generate_text(1, 3000)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [
        (None, text_a),
        (9, text_a),
        (5, text_a + " Edited."),
        (5, text_a.upper()),
        (7, text_b),
        (7, text_b),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    row_counts = collect_row_counts(deduplicated_df)
    assert Counter(row[0] for row in row_counts.elements()) == {5: 1, 7: 1, None: 1}
    assert row_counts <= collect_row_counts(docs_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_radius_with_too_many_variants(spark):
    with pytest.raises(SpecError):
        group_near_duplicates(documents(spark, []), radius=8)


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = Counter(
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in reference_result(sample_texts.items())
    )
    assert collect_row_counts(jobs.find_near_duplicates(spark, sample_dir)) == expected
