from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedwright.llm import jobs, token_counts
from feedwright.llm.pretokens import cut
from feedwright.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edge_case_text_strategy,
    collect_row_counts,
    documents,
    with_conflicting_columns,
)


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=jobs.resolve_tokenizer_path(name)
        ).encode
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def piece_model():
    return token_counts._load_sentencepiece(
        Path(jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)).read_bytes()
    )


@pytest.mark.parametrize(
    "name, broadcast_bytes",
    [
        (jobs.COUNTING_TOKENIZER, 0),
        (jobs.PACKING_TOKENIZER, 600),
        (jobs.ROUND_TRIP_TOKENIZER, 1 << 20),
    ],
)
def test_edge_case_counts_match_library_for_any_broadcast_limit(
    spark, name, broadcast_bytes
):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    expected = Counter(
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(
            count_tokens(docs_df, jobs.resolve_tokenizer_path(name), broadcast_bytes)
        )
        == expected
    )


@given(edge_case_text_strategy.filter(bool))
def test_tokens_do_not_cross_pretoken_boundaries(text):
    model = piece_model()
    pretokens = cut(pa.array([model.lead + text]))
    tokens = [
        token
        for pretoken in pretokens.strings()[pretokens.codes]
        for token in model.encode_pretoken(pretoken)
    ]
    assert tokens == library(jobs.COUNTING_TOKENIZER)(text)


def test_broadcast_filter_selects_most_frequent_pretokens_within_size_limit(spark):
    vocabulary_df = spark.range(1, 1001).selectExpr(
        "format_string('%04d', id) AS pretoken", "id * id AS uses"
    )
    broadcast_rows = vocabulary_df.filter(
        token_counts._build_broadcast_filter(vocabulary_df, 8400)
    ).collect()
    assert 50 <= len(broadcast_rows) <= 100
    assert min(row.uses for row in broadcast_rows) == (1001 - len(broadcast_rows)) ** 2


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_job_matches_library_counts_on_sample(spark, sample_dir, sample_texts):
    counts = {
        doc_id: len(library(jobs.COUNTING_TOKENIZER)(text))
        for doc_id, text in sample_texts.items()
    }
    expected = Counter(
        (doc_id, len(sample_texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    )
    assert collect_row_counts(jobs.count_document_tokens(spark, sample_dir)) == expected
