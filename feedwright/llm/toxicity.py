"""Toxicity classifier: logistic regression on hashed unigrams, bigrams and skip-grams, trained with FTRL-Proximal.

L1 regularization keeps a few hundred of the 16 million weights, so the model is broadcast and scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    shiftrightunsigned,
    xxhash64,
)

from feedwright.llm.batches import (
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    slices,
)
from feedwright.llm.columns import long_id, text_or_empty
from feedwright.llm.ftrl import FtrlLearner, FtrlSettings, sigmoid
from feedwright.llm.terms import mix64, top_bits, word_hashes

HASH_BITS = 23
# Distance between the two words of a pair: 1 produces bigrams, larger values produce skip-grams.
PAIR_GAPS = (1, 2)
PAIR_FEATURE_VALUE = 0.25
FULL_VALUE_WORDS = 400
WINDOW_STEP = FULL_VALUE_WORDS // 2
THRESHOLD = 0.5

# Words and pairs use separate index ranges, so the many pairs cannot collide with a predictive word.
_PAIR_FEATURE_OFFSET = 1 << HASH_BITS
_INTERCEPT_INDEX = 2 << HASH_BITS
_INTERCEPT_VALUE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and limits on the size of the training set.

    At most ``max_rows`` labelled documents are sampled by a hash of their ids. Whole documents from that sample are
    used up to a total of ``max_features`` features, which bounds the memory of the training task.
    """

    max_rows: int = 30_000
    max_features: int = 50_000_000
    epochs: int = 3
    ftrl: FtrlSettings = FtrlSettings()


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature indices (``coordinates``) and their nonzero weights. ``bias`` is the log-odds of an empty text."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``docs`` joined on ``doc_id`` to ``labels``, whose ``toxic`` column is 0 or 1.

    Features are hashed map-side. FTRL updates are sequential, so they run in a single task, in an order that does not
    depend on partitioning. Null labels and null ids are ignored, a document with conflicting labels counts as toxic,
    and duplicate rows count once. Without any toxic examples the model never predicts toxic.
    """
    valid_labels = labels.select(long_id(), col("toxic").cast("int")).dropna()
    sample = _sample_labels(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        training.max_rows,
    )
    texts = docs.select(long_id(), text_or_empty()).join(broadcast(sample), "doc_id")
    hashed_df = texts.select(xxhash64("doc_id", "text").alias("draw"), "toxic", "text")
    examples = map_slices(
        hashed_df,
        _build_training_examples,
        "draw long, toxic int, words long, coordinates array<int>",
    )
    sorted_df = examples.repartition(1).sortWithinPartitions("draw")
    weight_table = sorted_df.mapInArrow(
        partial(_train_ftrl, training), "coordinate long, weight double"
    ).toArrow()
    indices, weights = (
        column.to_numpy() for column in weight_table.sort_by("coordinate")
    )
    is_feature = indices != _INTERCEPT_INDEX
    bias = (
        training.ftrl.prior_log_odds
        + float(weights[~is_feature].sum()) * _INTERCEPT_VALUE
    )
    return ToxicityModel(indices[is_feature], weights[is_feature], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a 0 to 1 ``score`` based only on its text, and ``predicted`` (1 if score >= 0.5).

    A null or empty text is scored from the bias alone. A long text gets the maximum score over overlapping 400-word
    windows, so surrounding text cannot dilute a toxic passage. Duplicate rows and rows with a null or duplicate
    ``doc_id`` each produce an output row. Other columns are ignored; empty input gives empty output.
    """
    scored_df = docs.select(
        long_id(), _toxicity_score(docs.sparkSession, model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts as toxic. All columns are preserved, regardless of their names."""
    return docs.filter(_toxicity_score(docs.sparkSession, model) < THRESHOLD)


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` labels with the lowest id hashes. A prefilter sends only about twice that to the final task."""
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    return (
        labels.filter(id_hash * labels.count() < 2 * size + 100)
        .orderBy(id_hash, "doc_id")
        .limit(size)
    )


def _extract_features(
    hashes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each feature type, the document index and feature index of every occurrence."""
    doc_indices = offsets_to_parent_indices(offsets)
    yield doc_indices, top_bits(hashes, HASH_BITS)
    for gap in PAIR_GAPS:
        same_doc = doc_indices[:-gap] == doc_indices[gap:]
        pair_hashes = mix64(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])
        yield doc_indices[gap:][same_doc], _PAIR_FEATURE_OFFSET + top_bits(
            pair_hashes[same_doc], HASH_BITS
        )


def _deduplicate_features(
    features: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, feature index) pairs, sorted by document and then by feature."""
    keys = np.sort(
        np.concatenate(
            [doc_indices << 32 | indices for doc_indices, indices in features]
        )
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & 0xFFFFFFFF


def _sliding_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return window starts, window lengths and each text's first window index. A text's last window is end-aligned."""
    word_counts = np.diff(offsets)
    last_start = np.maximum(word_counts - FULL_VALUE_WORDS, 0)
    num_windows = (last_start + WINDOW_STEP - 1) // WINDOW_STEP + 1
    window_offsets = lengths_to_offsets(num_windows)
    doc_indices = offsets_to_parent_indices(window_offsets)
    starts = np.minimum(
        concat_ranges(np.zeros_like(num_windows), num_windows) * WINDOW_STEP,
        last_start[doc_indices],
    )
    return (
        offsets[doc_indices] + starts,
        np.minimum(word_counts, FULL_VALUE_WORDS)[doc_indices],
        window_offsets[:-1],
    )


def _values(indices: np.ndarray, num_words: np.ndarray | int) -> np.ndarray:
    """Return feature values, scaled down for examples longer than a window, as a label does not locate the toxic part."""
    length_scale = np.sqrt(FULL_VALUE_WORDS / np.maximum(num_words, FULL_VALUE_WORDS))
    return (
        np.where(indices < _PAIR_FEATURE_OFFSET, 1, PAIR_FEATURE_VALUE) * length_scale
    )


def _build_training_examples(batch: pa.RecordBatch) -> list:
    hashes, offsets = word_hashes(batch["text"])
    doc_indices, indices = _deduplicate_features(_extract_features(hashes, offsets))
    features = pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(len(offsets))), indices.astype(np.int32)
    )
    return [batch["draw"], batch["toxic"], np.diff(offsets), features]


def _train_ftrl(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples_by_hash = {}
    feature_budget = training.max_features
    for batch in batches:
        for doc_hash, toxic, num_words, indices in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch)
        ):
            if doc_hash not in examples_by_hash and len(indices) <= feature_budget:
                examples_by_hash[doc_hash] = indices.copy(), num_words, toxic > 0
                feature_budget -= len(indices)
    examples = list(examples_by_hash.values())

    learner = FtrlLearner(_INTERCEPT_INDEX + 1, training.ftrl)
    rng = np.random.default_rng(0)
    for _ in range(training.epochs):
        for indices, num_words, toxic in map(
            examples.__getitem__, rng.permutation(len(examples))
        ):
            values = np.append(_values(indices, num_words), _INTERCEPT_VALUE).astype(
                np.float32
            )
            learner.learn(np.append(indices, _INTERCEPT_INDEX), values, toxic)
    nonzero_indices, weights = learner.nonzero_weights()
    yield pa.record_batch(
        {"coordinate": nonzero_indices, "weight": weights.astype(np.float64)}
    )


def _toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast((model.coordinates, model.weights))
    bias = model.bias

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nonzero_indices, weights = broadcast_model.value
        has_weight = np.zeros(_INTERCEPT_INDEX, bool)
        has_weight[nonzero_indices] = True

        def filter_weighted_features(
            doc_indices: np.ndarray, indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            matches = np.flatnonzero(has_weight[indices])
            return doc_indices[matches], indices[matches]

        def score_texts(texts: pa.Array) -> np.ndarray:
            hashes, offsets = word_hashes(texts)
            starts, lengths, window_offsets = _sliding_windows(offsets)
            features = _extract_features(
                hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
            windows, indices = _deduplicate_features(
                filter_weighted_features(*group) for group in features
            )
            contributions = weights[
                np.searchsorted(nonzero_indices, indices)
            ] * _values(indices, lengths[windows])
            return sigmoid(
                bias
                + np.maximum.reduceat(
                    np.bincount(windows, contributions, len(starts)), window_offsets
                )
            )

        for texts in batches:
            score_chunks = [
                score_texts(chunk["text"])
                for chunk in slices([pa.record_batch({"text": texts})])
            ]
            yield pa.chunked_array(score_chunks, pa.float64()).combine_chunks()

    return toxicity(text_or_empty())
