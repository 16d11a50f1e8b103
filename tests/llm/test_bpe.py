import json
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwright import SpecError
from feedwright.llm import bpe, jobs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edge_case_text_strategy,
    collect_row_counts,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)


@cache
def both(name: str) -> tuple[bpe.Codec, Tokenizer]:
    tokenizer_json = Path(jobs.resolve_tokenizer_path(name)).read_text()
    return bpe.Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_bpe_merge(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    while candidates := [
        (merges[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        (_, merged_id), pos = min(candidates)
        symbols = [*symbols[:pos], merged_id, *symbols[pos + 2 :]]
    return symbols


@given(
    symbols=st.lists(st.integers(0, 2), max_size=30),
    pairs=st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True, max_size=30
    ),
)
def test_merge_table_matches_reference_implementation(symbols, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    merge_table = bpe.MergeTable(
        ((*pair, merged_id) for pair, (_, merged_id) in merges.items()), id_count=40
    )
    assert merge_table.apply(symbols) == reference_bpe_merge(symbols, merges)


@pytest.mark.parametrize("name", [jobs.ROUND_TRIP_TOKENIZER, jobs.PACKING_TOKENIZER])
@given(texts=st.lists(edge_case_text_strategy, min_size=1, max_size=3))
def test_codec_matches_reference_tokenizer(name, texts):
    codec, tokenizer = both(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_byte_level_round_trip_preserves_edge_case_rows(spark):
    path = jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), path),
        path,
    )
    assert collect_row_counts(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_decode_skips_null_and_unknown_ids():
    codec, tokenizer = both(jobs.ROUND_TRIP_TOKENIZER)
    ids = pa.array([None, [], [320, None, -7, 10**8, 321]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == ["", "", tokenizer.decode([320, 321])]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.round_trip(
            documents(spark, []), jobs.resolve_tokenizer_path(jobs.ROUND_TRIP_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(
        Path(jobs.resolve_tokenizer_path(jobs.ROUND_TRIP_TOKENIZER)).read_text()
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(SpecError, match="dropout"):
        bpe.encode(documents(spark, []), str(tmp_path / "random.json"))


def test_job_digests_match_reference_tokenizer(spark, sample_dir, sample_texts):
    _, tokenizer = both(jobs.ROUND_TRIP_TOKENIZER)
    expected = Counter()
    for doc_id, text in sample_texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        ] += 1
    assert collect_row_counts(jobs.digest_round_trips(spark, sample_dir)) == expected
