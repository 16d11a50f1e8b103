import math
import pickle
import random
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from tokenizers import Tokenizer

from feedwright import SpecError
from feedwright.llm import bm25, jobs, neighbours, packing, shards
from feedwright.llm.bm25 import FREQUENCY_BITS, IndexShard, Postings, compute_idf
from feedwright.llm.neighbours import (
    NO_NEIGHBOUR,
    StoredShard,
    best_neighbours,
    write_shard,
)
from feedwright.llm.packing import (
    assemble_sequences,
    pack_by_retrieval,
    compute_retrieval_order,
)
from feedwright.llm.terms import word_hashes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edge_case_text_strategy,
    collect_row_counts,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_path() -> str:
    return jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@cache
def encoders():
    return packing._build_byte_level_encoder(
        Path(tokenizer_path()).read_text()
    ), Tokenizer.from_file(tokenizer_path())


def encode_with_eos(text: str | None) -> list[int]:
    return encoders()[1].encode(text or "", add_special_tokens=False).ids + [0]


def group_pieces(pieces: list, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def assert_valid_packing(
    pieces: list, texts: dict[int, str], window: int = 1024
) -> None:
    """Assert that every token is in exactly one piece and that sequences have no gaps or overlaps."""
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids = encode_with_eos(texts[doc_id])
        assert [piece.start for piece in doc_pieces] + [len(ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        for piece in doc_pieces:
            id_bytes = struct.pack(
                f"<{piece.length}I", *ids[piece.start : piece.start + piece.length]
            )
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(id_bytes),
                len(ids),
            )
    for sequence_pieces in group_pieces(pieces, "sequence_id", "offset").values():
        *starts, end = 0, *accumulate(piece.length for piece in sequence_pieces)
        assert [piece.offset for piece in sequence_pieces] == starts and end <= window


def generate_topic_text(doc_id: int, topics: int) -> str:
    rng = random.Random(doc_id)
    return " ".join(
        f"topic{doc_id % topics}term{rng.randrange(12)} and the" for _ in range(10)
    )


@given(edge_case_text_strategy)
def test_encoder_matches_tokenizers_library(text):
    assert [*encoders()[0](pa.array([text]))[0], 0] == encode_with_eos(text)


def test_scores_match_bm25_formula():
    texts = [
        generate_text(seed, 20 + 7 * seed).lower().replace(".", "")
        for seed in range(25)
    ] + [""]
    words = [text.split() for text in texts]
    hashes, offsets = word_hashes(pa.array(texts))
    doc_freqs = np.bincount(
        Postings.of(hashes, offsets).buckets(), minlength=1 << FREQUENCY_BITS
    )
    idf = compute_idf(doc_freqs, len(texts))
    avg_doc_length = len(hashes) / len(texts)
    bucket_by_word = dict(zip(sum(words, []), hashes >> np.uint64(64 - FREQUENCY_BITS)))

    def reference_score(query: list[str], doc: list[str]) -> float:
        total = 0
        for word in set(query) & set(doc):
            doc_freq = doc_freqs[bucket_by_word[word]]
            term_freq = doc.count(word)
            term_idf = max(
                math.log((max(len(texts) - doc_freq, 0) + 0.5) / (doc_freq + 0.5)), 0
            )
            total += (
                term_idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length))
            )
        return total

    index = IndexShard(hashes, offsets, idf, avg_doc_length)
    for seed, query in enumerate(words):
        expected = [reference_score(query, doc) for doc in words]
        assert np.delete(index.scores(seed), seed) == pytest.approx(
            np.delete(expected, seed), rel=1e-5
        )


def test_window_is_filled_with_top_unused_neighbours_of_seed():
    scores = np.array(
        [[9, 0, 1, 5, 0], [0] * 5, [9, 1, 9, 9, 2], [0] * 5, [0] * 5], float
    )
    assert list(
        compute_retrieval_order(scores.__getitem__, [3, 3, 6, 3, 3], window=10)
    ) == [0, 3, 2, 4, 1]


def test_score_ties_are_broken_by_document_order():
    assert list(
        compute_retrieval_order(lambda _: np.zeros(4), [1, 1, 1, 1], window=3)
    ) == [0, 1, 2, 3]


def test_packing_groups_by_topic_regardless_of_input_partitioning(spark):
    texts = {doc_id: generate_topic_text(doc_id, topics=20) for doc_id in range(600)}
    packed_dfs = [
        pack_by_retrieval(
            documents(spark, texts.items()).repartition(n),
            tokenizer_path(),
            256,
            shard_bytes=60_000,
        )
        for n in (1, 5)
    ]
    pieces = packed_dfs[0].collect()
    assert_valid_packing(pieces, texts, window=256)
    pairs = [
        pair
        for group in group_pieces(pieces, "sequence_id", "offset").values()
        for pair in pairwise(group)
    ]
    assert (
        np.mean([left.doc_id % 20 == right.doc_id % 20 for left, right in pairs]) > 0.85
    )
    assert sorted(pieces) == sorted(packed_dfs[1].collect())


@pytest.mark.parametrize(
    "words, window", [(40, 256), (3, 1024)], ids=["few to a window", "many to a window"]
)
def test_top_unused_neighbours_are_selected_across_all_shards(spark, words, window):
    texts = {
        doc_id: f"{generate_text(doc_id, words)} {'abc'[doc_id % 3] * 2}"
        for doc_id in range(600)
    }
    pieces = pack_by_retrieval(
        documents(spark, texts.items()), tokenizer_path(), window, shard_bytes=50_000
    ).collect()
    assert_valid_packing(pieces, texts, window)
    hashes, offsets = word_hashes(pa.array(texts.values()))
    doc_freqs = np.bincount(
        Postings.of(hashes, offsets).buckets(), minlength=1 << FREQUENCY_BITS
    )
    full_index = IndexShard(
        hashes, offsets, compute_idf(doc_freqs, len(texts)), len(hashes) / len(texts)
    )
    unused, scores = np.ones(len(texts), bool), None
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset and scores[unused].max() > 0:
            assert scores[piece.doc_id] == pytest.approx(scores[unused].max(), rel=1e-4)
        else:
            scores = full_index.scores(piece.doc_id)
        unused[piece.doc_id] = piece.start + piece.length < piece.doc_tokens


def test_skewed_duplicate_group_is_spread_across_shards(spark):
    rows = [
        (doc_id, generate_text(0 if doc_id % 2 else doc_id, 30))
        for doc_id in range(1000)
    ]
    packed_df = pack_by_retrieval(
        documents(spark, rows), tokenizer_path(), shard_bytes=35_000
    )
    assert get_executed_plan(packed_df).count("Exchange") == 1
    pieces = packed_df.filter("start = 0").collect()
    assert len(pieces) == 1000
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 80


def test_similar_documents_are_colocated_when_ranges_contain_multiple_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "MOST_DRAWS", 4 * shards.SAMPLES_PER_RANGE)
    monkeypatch.setattr(
        packing, "best_neighbours", search_spy := Mock(wraps=packing.best_neighbours)
    )
    texts = {
        doc_id: f"{generate_text(doc_id % 500, 60)} Edition{doc_id}"
        for doc_id in range(1000)
    }
    pieces = pack_by_retrieval(
        documents(spark, texts.items()), tokenizer_path(), 4096, shard_bytes=10_000
    ).collect()
    assert_valid_packing(pieces, texts, window=4096)
    sequence_by_doc = {piece.doc_id: piece.sequence_id for piece in pieces}
    _, index, _ = search_spy.call_args_list[0].args
    assert (
        len({sequence_id >> 32 for sequence_id in sequence_by_doc.values()})
        <= 6
        < 50
        < len(index)
    )
    assert len({piece.sequence_id for piece in pieces}) == math.ceil(
        sum(piece.length for piece in pieces) / 4096
    )
    assert (
        np.mean(
            [
                sequence_by_doc[doc_id] == sequence_by_doc[doc_id + 500]
                for doc_id in range(500)
            ]
        )
        > 0.8
    )


def test_shards_group_documents_by_language_and_length(spark):
    # Two synthetic languages, each with short and long texts.
    kinds = [(article, count) for article in ("the", "der") for count in (10, 80)]
    rows = [
        (i, " ".join(f"{kinds[i % 4][0]} w{i}x{n}" for n in range(kinds[i % 4][1])))
        for i in range(800)
    ]
    texts_df = documents(spark, rows).select("doc_id", "text")
    ranges_df = shards.group_by_range(
        texts_df, shards.compute_corpus_stats(texts_df, 30_000)
    ).agg({"doc_id": "collect_list"})
    kinds_per_range = [
        len({doc_id % 4 for doc_id in doc_ids}) for _, doc_ids in ranges_df.collect()
    ]
    assert len(kinds_per_range) > 20 and sum(kinds_per_range) < len(
        kinds_per_range
    ) + len(kinds)


def test_batched_shard_queries_return_exact_neighbours(spark, tmp_path):
    rng = np.random.default_rng(0)
    num_docs = 480
    top_k = 12
    # Integer impacts make sums independent of addition order and produce many tied scores.
    impacts = rng.integers(1, 4, (300, num_docs)) * (
        rng.random((300, num_docs)) < 0.5 / np.arange(1, 301)[:, None]
    )
    index = [
        StoredShard(f"{tmp_path}/{docs[0]}", docs)
        for docs in rng.permutation(num_docs).reshape(60, -1)
    ]
    for shard in index:
        shard_impacts = impacts[:, shard.docs]
        write_shard(
            shard.location,
            bm25.PostingLists.of(
                *shard_impacts.nonzero(),
                shard_impacts[shard_impacts > 0],
                len(shard.docs),
            ),
        )
    scores = (impacts > 0).T @ impacts
    for seed, actual in enumerate(best_neighbours(spark, index, top_k).tolist()):
        candidates = [
            doc for doc in np.roll(np.arange(num_docs), -seed)[1:] if scores[seed, doc]
        ]
        assert (
            actual
            == (
                sorted(candidates, key=(-scores[seed]).__getitem__)
                + [NO_NEIGHBOUR] * top_k
            )[:top_k]
        )


def test_neighbour_search_does_not_hold_all_rankings_in_memory(spark, tmp_path):
    num_docs, top_k = 4800, 1000
    index = [
        StoredShard(f"{tmp_path}/{docs[0]}", docs)
        for docs in np.arange(num_docs).reshape(24, -1)
    ]
    for location, docs in index:
        write_shard(
            location,
            bm25.PostingLists.of(
                docs // 2, docs - docs[0], np.ones(len(docs)), len(docs)
            ),
        )
    tracemalloc.start()
    try:
        rankings = best_neighbours(spark, index, top_k)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        np.array_equal(rankings[:, 0], np.arange(num_docs) ^ 1)
        and (rankings[:, 1:] == NO_NEIGHBOUR).all()
    )
    assert rankings.shape == (num_docs, top_k) and peak_bytes < rankings.nbytes / 2


def test_stored_shard_is_compressed_and_round_trips(tmp_path):
    hashes, offsets = word_hashes(
        pa.array([f"{generate_text(i, 30 + i % 90)} name{i}" for i in range(600)])
    )
    doc_freqs = np.bincount(
        Postings.of(hashes, offsets).buckets(), minlength=1 << FREQUENCY_BITS
    )
    full_postings = IndexShard(
        hashes, offsets, compute_idf(doc_freqs, 600), len(hashes) / 600
    ).lists
    for name, postings in {
        "full": full_postings,
        "empty": full_postings.only([]),
    }.items():
        write_shard(f"{tmp_path}/{name}", postings)
        loaded = neighbours._read_shard(
            StoredShard(f"{tmp_path}/{name}", np.arange(postings.size))
        )
        for actual, expected in zip(loaded, postings):
            np.testing.assert_array_equal(actual, expected, strict=True)
    assert (tmp_path / "full").stat().st_size < 0.75 * sum(
        array.nbytes for array in full_postings[:-1]
    )


def test_texts_are_compressed_for_shuffle_and_round_trip(spark):
    rows = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(60)] + [
        (60, ""),
        (61, "é\x00𝄞"),
    ]
    texts_df = documents(spark, rows).select("doc_id", "text")
    ranges = shards.group_by_range(
        texts_df, shards.compute_corpus_stats(texts_df, 30_000)
    )

    def decompress_and_measure(group):
        table = pa.Table.from_batches(
            shards.split_into_shards(group.to_batches(), 30_000)
        ).select(["doc_id", "text"])
        return table.append_column(
            "share", pa.array([group.nbytes / len(group)] * len(table))
        )

    shuffled_rows = ranges.applyInArrow(
        decompress_and_measure, "doc_id long, text string, share double"
    ).collect()
    assert sorted((row.doc_id, row.text) for row in shuffled_rows) == rows
    assert sum(row.share for row in shuffled_rows) < 0.6 * sum(
        len(text.encode()) for _, text in rows
    )


def test_score_bands_are_bounded_and_include_all_terms(monkeypatch):
    for name, limit in {
        "_SCORES_AT_ONCE": 3000,
        "_DENSE_CELLS": 3000,
        "_HITS_AT_ONCE": 500,
    }.items():
        monkeypatch.setattr(bm25, name, limit)
    rng = np.random.default_rng(0)
    impacts = rng.integers(1, 9, (200, 200)) * (
        rng.random((200, 200)) < 3 / np.arange(1, 201)[:, None]
    )
    postings = bm25.PostingLists.of(*impacts.nonzero(), impacts[impacts > 0], 200)
    bands = [
        band for _, band in postings.score_bands(bm25.Queries([postings, postings]))
    ]
    assert max(band.size for band in bands) <= 3000 + 400
    assert np.array_equal(np.concatenate(bands), np.tile(impacts.T @ (impacts > 0), 2))


def test_long_document_scoring_uses_bounded_memory_and_includes_all_terms():
    # Each term appears in every tenth query. One document contains all terms; the others contain few or none.
    query_terms = (np.arange(2000)[:, None] + np.arange(5000)) % 10 == 0
    impacts = np.zeros((2000, 30))
    impacts[:, 3], impacts[:5, 4], impacts[-5:, 28] = 1 + np.arange(2000) % 7, 2, 3
    queries = bm25.Queries(
        [bm25.PostingLists.of(*query_terms.nonzero(), query_terms[query_terms], 5000)]
    )
    postings = bm25.PostingLists.of(*impacts.nonzero(), impacts[impacts > 0], 30)
    tracemalloc.start()
    try:
        bands = [band for _, band in postings.score_bands(queries)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(np.concatenate(bands), impacts.T @ query_terms)
    assert peak_bytes < 3 * sum(band.nbytes for band in bands)


def test_pickled_impact_dtype_keeps_numpy_fast_path():
    assert np.empty(1, pickle.loads(pickle.dumps(bm25._MATCH_DTYPE)))[
        "impact"
    ].dtype is np.dtype(np.float32)


def test_edge_case_rows_are_packed_exactly_once(spark):
    rows = EDGE_CASE_ROWS + [(7, "identical rows overfill their shard")] * 50
    packed_df = pack_by_retrieval(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_path(),
        shard_bytes=2000,
    )
    expected = Counter(
        (doc_id, token) for doc_id, text in rows for token in encode_with_eos(text)
    )
    assert (
        Counter(
            (piece.doc_id, token)
            for piece in packed_df.collect()
            for token in piece.ids
        )
        == expected
    )
    sequences = assemble_sequences(packed_df, pad_id=-1).collect()
    assert sum(sequence.n_tokens for sequence in sequences) == expected.total()
    assert all(
        sequence.ids[sequence.n_tokens :] == [-1] * (1024 - sequence.n_tokens)
        for sequence in sequences
    )


def test_large_layout_skips_broadcast_and_returns_same_pieces(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs_df = documents(
        spark,
        EDGE_CASE_ROWS + [(doc_id, generate_text(doc_id, 60)) for doc_id in range(50)],
    )
    broadcast_df = pack_by_retrieval(docs_df, tokenizer_path(), 64)
    monkeypatch.setattr(packing, "BROADCAST_PIECES", 10)
    shuffled_df = pack_by_retrieval(docs_df, tokenizer_path(), 64)
    assert "BroadcastExchange" in get_executed_plan(
        broadcast_df
    ) and "BroadcastExchange" not in get_executed_plan(shuffled_df)
    assert Counter(map(repr, shuffled_df.collect())) == Counter(
        map(repr, broadcast_df.collect())
    )


def test_layout_without_ids_is_sliced_and_checksummed_without_python_workers(spark):
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(20)}
    layout_df = jobs.build_packing_layout(documents(spark, texts.items()))
    assert "EvalPython" not in get_executed_plan(
        layout_df
    ) and "InArrow" not in get_executed_plan(layout_df)
    assert_valid_packing(layout_df.collect(), texts)


def test_long_document_is_stored_in_bounded_blocks_without_losing_tokens(spark):
    texts = {doc_id: generate_text(doc_id, 5 + 150 * doc_id) for doc_id in range(12)}
    window = 16
    packed_df = pack_by_retrieval(
        documents(spark, texts.items()), tokenizer_path(), window
    )
    blocks = spark.read.parquet(
        *(file for file in packed_df.inputFiles() if "token-ids" in file)
    ).collect()
    assert len(blocks) > 5 * len(texts)
    assert (
        max(len(row.block) for row in blocks)
        == 4 * (packing.WINDOWS_PER_BLOCK + 1) * window
    )
    pieces = packed_df.collect()
    assert_valid_packing(pieces, texts, window)
    for doc_id, doc_pieces in group_pieces(pieces, "doc_id", "start").items():
        assert [
            token for piece in doc_pieces for token in piece.ids
        ] == encode_with_eos(texts[doc_id])


def test_empty_input_returns_no_rows(spark):
    assert not collect_row_counts(jobs.build_packing_layout(documents(spark, [])))


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(SpecError):
        pack_by_retrieval(
            documents(spark, []), jobs.resolve_tokenizer_path(jobs.ROUND_TRIP_TOKENIZER)
        )


def test_job_packs_sample_with_minimal_padding(spark, sample_dir, sample_texts):
    pieces = jobs.pack_documents(spark, sample_dir).collect()
    assert_valid_packing(pieces, sample_texts)
    assert sum(piece.length for piece in pieces) > 0.998 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
