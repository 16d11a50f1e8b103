from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from feedwright import SpecError
from feedwright.llm import jobs
from feedwright.llm.digest_index import DigestIndex
from feedwright.llm.expected import EXACT_DUPLICATES_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)


def run_reference_sql(table) -> Counter:
    return Counter(
        duckdb.connect()
        .register("documents", table)
        .sql(EXACT_DUPLICATES_SQL)
        .fetchall()
    )


def test_edge_case_results_match_reference_sql(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert collect_row_counts(
        DigestIndex(spark, tmp_path / "index").add(with_conflicting_columns(docs_df))
    ) == run_reference_sql(docs_df.toArrow())


def test_index_persists_across_sessions(spark, tmp_path):
    index_path = tmp_path / "it's an index"
    DigestIndex(spark, index_path, buckets=3).add(
        documents(spark, [(1, "old"), (2, "old"), (3, "alone")])
    )
    new_session = spark.newSession()
    batch_df = documents(new_session, [(7, "old"), (8, "new"), (9, "new"), (10, "Old")])
    expected = {
        (7, 2, 1, False): 1,
        (8, 9, 2, False): 1,
        (9, 9, 2, True): 1,
        (10, 10, 1, True): 1,
    }
    for _ in range(2):
        assert (
            collect_row_counts(
                DigestIndex(new_session, index_path).add(batch_df).drop("text_sha256")
            )
            == expected
        )
        assert sorted(pq.read_table(index_path)["keep_id"].to_pylist()) == [2, 3, 9, 10]
    with pytest.raises(SpecError, match="3 buckets"):
        DigestIndex(spark, index_path, buckets=4)


def test_index_is_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, tmp_path, buckets=5)
    result_df = index.add(
        documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(200)])
    )
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 5 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    with index.table() as table_name:
        plan = get_executed_plan(
            index.unseen(
                spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest"),
                table_name,
            )
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_deduplicate_keeps_one_full_row_per_text(spark, tmp_path):
    rows = [(doc_id, "dominant") for doc_id in range(300)] + [
        (299, "dominant"),
        (5, "own"),
        (None, None),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = DigestIndex(spark, tmp_path).deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = Counter((row.doc_id, row.text or "") for row in deduplicated_df.collect())
    assert actual == {(299, "dominant"): 1, (5, "own"): 1, (None, ""): 1}


def test_empty_input_returns_no_rows_and_leaves_index_usable(spark, tmp_path):
    assert (
        DigestIndex(spark, tmp_path).deduplicate(documents(spark, [])).collect() == []
    )
    assert (
        DigestIndex(spark, tmp_path).add(documents(spark, [(1, "first")])).first().kept
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(pq.read_table(f"{sample_dir}/documents.parquet"))
    assert collect_row_counts(jobs.find_exact_duplicates(spark, sample_dir)) == expected
