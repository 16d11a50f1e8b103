import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwright.llm import jobs
from feedwright.llm.ftrl import FtrlLearner, FtrlSettings
from feedwright.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults used as toxic terms in these tests.
INSULTS = ("grumblewort", "snarkle", "blightfoot", "mudgeon")


def insulting(seed: int) -> str:
    return " ".join([generate_text(seed, 60), *random.Random(seed).sample(INSULTS, 2)])


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [(i, insulting(i) if i % 4 == 0 else generate_text(i, 60)) for i in range(500)],
    )


@pytest.fixture(scope="module")
def known(spark):
    return labels(spark, ((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)))


@pytest.fixture(scope="module")
def model(corpus, known):
    return train_toxicity(corpus, known)


def test_ftrl_learner_matches_published_algorithm():
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=0.8, l2=0.1)
    rng = random.Random(0)
    learner = FtrlLearner(30, settings)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i: int) -> float:
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return (
            0.0
            if abs(z[i]) <= settings.l1
            else -(z[i] - math.copysign(settings.l1, z[i])) / denominator
        )

    for _ in range(300):
        x = {i: rng.random() for i in rng.sample(range(30), 5)}
        label, w = int(min(x) < 3), {i: compute_weight(i) for i in x}
        p = 1 / (1 + math.exp(-settings.prior_log_odds - sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (p - label) * x[i]
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / settings.alpha * w[i]
            )
            n[i] += g * g
        learner.learn(np.array(list(x)), np.array(list(x.values()), np.float32), label)
    expected = {i: compute_weight(i) for i in range(30) if compute_weight(i)}
    assert dict(zip(*learner.nonzero_weights())) == pytest.approx(expected, abs=1e-4)
    assert 0 < len(expected) < 30


def test_sparse_model_drops_held_out_toxic_rows_and_preserves_clean_rows(corpus, model):
    assert len(model.weights) < 50
    held_out_df = with_conflicting_columns(corpus.filter("doc_id >= 400"))
    assert collect_row_counts(drop_toxic(held_out_df, model)) == collect_row_counts(
        held_out_df.filter("doc_id % 4 != 0")
    )


def test_long_text_is_dropped_only_if_it_has_toxic_passages(spark, model):
    toxic = " ".join(map(insulting, range(1000, 2700)))
    clean = generate_text(1, 100_000)
    assert collect_row_counts(
        drop_toxic(documents(spark, enumerate([toxic, clean])), model).select("doc_id")
    ) == {(1,): 1}


def test_detects_toxic_passage_at_any_position_in_long_text(spark, model):
    words = generate_text(1, 20_050).split()
    positions = (0, 199, 399, 10_000, 20_050)
    rows = [
        (position, " ".join([*words[:position], *INSULTS[:2], *words[position:]]))
        for position in positions
    ]
    assert [
        row.predicted for row in score_toxicity(documents(spark, rows), model).collect()
    ] == [1] * len(positions)


@pytest.mark.parametrize("gap", ["", "{}"], ids=["bigram", "skip-gram"])
def test_word_order_is_learned(spark, gap):
    def build_text(doc_id: int) -> str:
        first, last = ("you", "stink") if doc_id % 2 else ("stink", "you")
        return f"{generate_text(doc_id, 10)} {first} {gap.format(f'w{doc_id}')} {last} {generate_text(-doc_id - 1000, 10)}"

    docs_df = documents(spark, [(doc_id, build_text(doc_id)) for doc_id in range(700)])
    model = train_toxicity(
        docs_df, labels(spark, ((doc_id, doc_id % 2) for doc_id in range(600)))
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in score_toxicity(docs_df.filter("doc_id >= 600"), model).collect()
    )


def test_training_is_unaffected_by_partitioning_duplicates_and_null_labels(
    spark, corpus, known, model
):
    noisy_labels_df = known.union(known).union(
        labels(spark, [(None, 1), (450, None), (0, 0), (9999, 1)])
    )
    retrained = train_toxicity(
        with_conflicting_columns(corpus.union(corpus).repartition(7)), noisy_labels_df
    )
    assert np.array_equal(retrained.coordinates, model.coordinates) and np.array_equal(
        retrained.weights, model.weights
    )


def test_training_sample_respects_row_and_feature_limits(corpus, known):
    assert len(train_toxicity(corpus, known, TrainingConfig(max_rows=1)).weights) == 0
    assert (
        len(train_toxicity(corpus, known, TrainingConfig(max_features=10)).weights) == 0
    )


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    rows = scored_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert [row.score for row in rows if row.doc_id in (0, 1)] == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * 2
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_model_trained_on_empty_input_drops_no_rows(spark, corpus):
    model = train_toxicity(documents(spark, []), labels(spark, []))
    assert drop_toxic(corpus, model).count() == 500
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_job_achieves_high_held_out_f1_without_label_leakage(
    spark, sample_dir, tmp_path
):
    large_sample_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    # Flip the held-out labels so that leaking them into training would lower the F1 score.
    pq.write_table(
        pa.table(
            {
                "doc_id": list(true_labels),
                "toxic": [
                    toxic ^ (doc_id in held_out_ids)
                    for doc_id, toxic in true_labels.items()
                ],
            }
        ),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    rows = [
        row
        for row in jobs.score_documents_for_toxicity(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )
