import pyarrow.parquet as pq

from feedwright.llm.__main__ import main
from tests.llm.corpus import documents
from tests.llm.test_packing import encode_with_eos


def test_successive_batches_share_an_index(spark, tmp_path):
    for batch_id, rows in enumerate([[(1, "old")], [(2, "old"), (3, "new")]]):
        documents(spark, rows).write.parquet(f"{tmp_path}/{batch_id}/documents.parquet")
        path_args = [
            "--data-dir",
            f"{tmp_path}/{batch_id}",
            "--out",
            f"{tmp_path}/{batch_id}/out",
        ]
        main(
            ["exact-duplicates", *path_args, "--index-dir", f"{tmp_path}/index"], spark
        )
    results = pq.read_table(f"{tmp_path}/1/out").to_pylist()
    assert {row["doc_id"]: row["keep_id"] for row in results} == {2: 1, 3: 3}


def test_writes_sequences_with_token_ids(spark, tmp_path):
    documents(spark, [(1, "A short text.")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["sequences", "--data-dir", str(tmp_path), "--out", f"{tmp_path}/out"], spark)
    [sequence], ids = pq.read_table(f"{tmp_path}/out").to_pylist(), encode_with_eos(
        "A short text."
    )
    assert (sequence["n_tokens"], sequence["ids"]) == (
        len(ids),
        ids + [0] * (1024 - len(ids)),
    )
