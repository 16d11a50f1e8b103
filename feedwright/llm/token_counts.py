"""Count tokens without storing token ids, tokenizing each distinct pre-token in the corpus once."""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedwright import storage
from feedwright.errors import SpecError
from feedwright.frames import repartition_across_cores
from feedwright.llm.batches import (
    map_slices,
    offsets_to_parent_indices,
    cache_per_worker,
)
from feedwright.llm.columns import long_id, repeat_rows, text_or_empty
from feedwright.llm.pretokens import EncodeFn, cut, require_pretoken_consistency
from feedwright.session import scratch_tables

BROADCAST_BYTES = 48 << 20
# Worker memory overhead per broadcast dictionary entry (excluding its text), and the maximum entry length in bytes.
_ENTRY_OVERHEAD_BYTES = 80
_MAX_ENTRY_LENGTH = 1024


class _TokenizerModel(NamedTuple):
    """A pre-token encoder, and the prefix that the tokenizer adds to every non-empty text."""

    encode_pretoken: EncodeFn
    lead: str


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs``, excluding BOS, EOS and padding tokens.

    ``tokenizer_path`` points to a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file. The token
    count of each distinct pre-token is computed once, joined to the per-document pre-token frequencies, and summed. The
    most frequent pre-tokens, up to ``broadcast_bytes``, are broadcast and joined map-side. Frequency rows for the rest
    are shuffled and sorted by pre-token, then tokenized within each partition. The join therefore has no hot keys and
    shuffles only one side. The result does not depend on ``broadcast_bytes``.

    Null or empty texts have zero bytes and tokens; long texts are not truncated. Every input row produces one output
    row, including duplicate rows and rows with a null or duplicate ``doc_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    load_model = (
        _load_sentencepiece if tokenizer_path.endswith(".model") else _load_tokenizer
    )
    content = b"".join(storage.read_chunks(tokenizer_path))
    text = text_or_empty()
    texts = docs.select(
        long_id(),
        xxhash64(text).alias("text_hash"),
        octet_length(text).cast("long").alias("n_bytes"),
        when(text == "", "")
        .otherwise(concat(lit(load_model(content).lead), text))
        .alias("text"),
    )
    count_pieces = _make_token_counter(
        cache_per_worker(docs.sparkSession, load_model, content)
    )
    with scratch_tables(docs.sparkSession) as persist:
        candidates = persist(_find_recurring_pretokens(texts))
        common_pretokens = candidates.filter(
            _build_broadcast_filter(candidates, broadcast_bytes)
        )
        token_counts = (
            repartition_across_cores(common_pretokens)
            .select("pretoken", count_pieces("pretoken"))
            .toArrow()
        )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        dict(zip(*(column.to_numpy().tolist() for column in token_counts)))
    )

    schema = "doc_id long, text_hash long, n_bytes long, pretoken string, uses long"
    partial_counts = map_slices(
        texts, partial(_join_common_pretokens, broadcast_counts), schema
    )
    # Subtotal rows have a null pre-token and need no co-location, so salt them with their partition id.
    salted = partial_counts.withColumn(
        "lane", when(col("pretoken").isNull(), spark_partition_id())
    )
    colocated = salted.hint("rebalance", "pretoken", "lane").sortWithinPartitions(
        xxhash64("pretoken")
    )
    totals = (
        colocated.withColumn("pieces", count_pieces("pretoken"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            count("n_bytes").alias("copies"),
            F.sum(col("uses") * coalesce("pieces", lit(1))).alias("tokens"),
        )
    )
    return repeat_rows(totals, "copies").select(
        "doc_id", "n_bytes", expr("tokens div copies").alias("n_tokens")
    )


def _make_token_counter(
    get_model: Callable[[], _TokenizerModel],
) -> Callable[[str], Column]:
    """Build a UDF that counts the tokens in a pre-token. Each distinct pre-token is tokenized once per batch."""

    @arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = get_model().encode_pretoken
        for pretokens in map(pa.Array.dictionary_encode, batches):
            distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
            yield pa.array(np.fromiter(map(len, map(encode, distinct)), np.int32)).take(
                pretokens.indices
            )

    # Spark optimizes away a sort below an aggregate unless the sort feeds a nondeterministic function.
    return count_pieces.asNondeterministic()


def _find_recurring_pretokens(texts: DataFrame) -> DataFrame:
    """Return broadcast candidates: pre-tokens that repeat within a slice (a few MB), with their counts in such slices."""

    def count_recurring(batch: pa.RecordBatch) -> list:
        pretokens = cut(batch["text"])
        frequencies = np.bincount(pretokens.codes)
        return [
            pretokens.distinct.filter(frequencies > 1),
            frequencies[frequencies > 1],
        ]

    partial_counts = map_slices(
        texts.select("text"), count_recurring, "pretoken string, uses long"
    )
    return partial_counts.groupBy("pretoken").agg(F.sum("uses").alias("uses"))


def _build_broadcast_filter(vocabulary: DataFrame, broadcast_bytes: int) -> Column:
    """Build a filter for the most frequent pre-tokens that fit in ``broadcast_bytes``, using up to 512 frequency buckets."""
    bucket = floor(8 * log2("uses"))
    size = octet_length("pretoken")
    histogram = (
        vocabulary.filter(size <= _MAX_ENTRY_LENGTH)
        .groupBy(bucket)
        .agg(F.sum(size + _ENTRY_OVERHEAD_BYTES))
        .collect()
    )
    remaining_bytes = broadcast_bytes
    cutoff_bucket = -1
    for bucket_id, bucket_bytes in sorted(histogram, reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            cutoff_bucket = bucket_id
            break
    return (size <= _MAX_ENTRY_LENGTH) & (bucket > cutoff_bucket)


def _join_common_pretokens(known: Broadcast, batch: pa.RecordBatch) -> list:
    """Return each document's token subtotal for broadcast pre-tokens, then per-document frequencies for the rest."""
    pretokens = cut(batch["text"])
    pairs, frequencies = np.unique(
        offsets_to_parent_indices(pretokens.offsets) << 32 | pretokens.codes,
        return_counts=True,
    )
    doc_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF
    token_counts = np.fromiter(
        map(known.value.get, pretokens.strings(), repeat(-1)), np.int64
    )[codes]
    unmatched = np.flatnonzero(token_counts < 0)
    subtotals = np.bincount(
        doc_indices, frequencies * np.maximum(token_counts, 0), batch.num_rows
    ).astype(np.int64)
    row_indices = np.concatenate([np.arange(batch.num_rows), doc_indices[unmatched]])
    return [
        batch["doc_id"].take(row_indices),
        batch["text_hash"].take(row_indices),
        pa.concat_arrays([batch["n_bytes"], pa.nulls(len(unmatched), pa.int64())]),
        pa.concat_arrays(
            [
                pa.nulls(batch.num_rows, pretokens.distinct.type),
                pretokens.distinct.take(codes[unmatched]),
            ]
        ),
        np.concatenate([subtotals, frequencies[unmatched]]),
    ]


def _load_sentencepiece(content: bytes) -> _TokenizerModel:
    processor = SentencePieceProcessor(model_proto=content)
    if any(
        re.search("[^▁]▁|.\n|\n.", processor.id_to_piece(piece_id))
        for piece_id in range(len(processor))
    ):
        raise SpecError("this model has pieces that reach across white space")
    # SentencePiece prepends a space to its input. A leading newline stops that space from merging with the pre-token.
    prefix_length = len(processor.encode("\n"))
    model = _TokenizerModel(
        lambda pretoken: processor.encode("\n" + pretoken)[prefix_length:], lead=" "
    )
    require_pretoken_consistency(processor.encode, *model)
    return model


def _load_tokenizer(content: bytes) -> _TokenizerModel:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = _TokenizerModel(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids, lead=""
    )
    require_pretoken_consistency(model.encode_pretoken, *model)
    return model
