import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from feedwright.llm import jobs
from feedwright.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_references,
    judge_quality,
)
from feedwright.llm.text_statistics import jensen_shannon_distance
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 100 + 9 * doc_id, lang), lang)
    for doc_id, lang in enumerate(["en", "de"] * 20)
]
# Synthetic low-quality texts. None is repetitive, so only the distance checks can reject them.
LOW_QUALITY_TEXTS = {
    "symbols": generate_text(50).replace(" ", "$$$ "),
    "shouting": generate_text(51).upper(),
    "table": generate_text(52).replace(" ", " |"),
    "numbers": " ".join(str(number**3) for number in range(200)),
    "keywords": " ".join(
        word for word in generate_text(53, 900).split() if len(word) > 5
    ),
}


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeats > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def reference_js_distance(left: list[float], right: list[float]) -> float:
    pairs = [*zip(left, right), *zip(right, left)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(documents(spark, CLEAN_DOCS))


def test_edge_case_counts_match_brute_force(spark, references):
    rng = random.Random(0)
    noise_rows = [
        (100 + n, "".join(rng.choices(["a", "b", " ", " ", "\n", "\r", "#", "É"], k=n)))
        for n in range(200)
    ]
    # Repetition threshold: exactly half of the words repeated (passes), then just over half (fails).
    boundary_rows = [
        (900 + n, "x " * 30 + " ".join(f"w{i}" for i in range(30 - n))) for n in (0, 1)
    ]
    rows = EDGE_CASE_ROWS + noise_rows + boundary_rows
    quality_df = judge_quality(
        with_conflicting_columns(documents(spark, rows, lang=None)), references
    )
    assert collect_row_counts(quality_df.select(*BASE_COLUMNS)) == Counter(
        reference_counts(*row) for row in rows
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.7, 0.3, 0.0], [0.2, 0.7, 0.1]),
    ],
)
def test_jensen_shannon_distance_matches_definition(spark, one, other):
    actual = (
        spark.range(1).select(jensen_shannon_distance(lit(one), lit(other))).first()[0]
    )
    assert actual == pytest.approx(reference_js_distance(one, other))


def test_distances_use_nearest_reference(spark, references):
    text = generate_text(77, 300, "de") + " 1984 © 50%"
    words = text.split()
    result = judge_quality(documents(spark, [(1, text)]), references).first()
    counts = [
        len(re.findall(pattern, text))
        for pattern in ("[a-z]", " ", "[0-9]+", "[A-Z]", "[.]", "[©%]")
    ]
    class_shares = [count / sum(counts) for count in counts]
    german_ref = next(ref for ref in references if ref.lang == "de")
    word_shares = [
        sum(map(words.count, word_bin)) / len(words)
        for word_bin in german_ref.word_bins
    ]
    assert result.word_distance == pytest.approx(
        reference_js_distance(
            [*word_shares, 1 - sum(word_shares)], german_ref.word_shares
        )
    )
    assert result.class_distance == pytest.approx(
        min(reference_js_distance(class_shares, ref.class_shares) for ref in references)
    )


def test_drops_low_quality_and_keeps_prose_with_wrong_or_missing_language(
    spark, references
):
    mislabelled = [
        (60, generate_text(60, 900, "de"), "en"),
        (61, generate_text(61, 900, "de"), None),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *CLEAN_DOCS,
                *mislabelled,
                *enumerate(LOW_QUALITY_TEXTS.values(), start=100),
            ],
        )
    )
    assert not any(reference_counts(0, text)[-1] for text in LOW_QUALITY_TEXTS.values())
    assert collect_row_counts(
        drop_low_quality(docs_df, references)
    ) == collect_row_counts(docs_df.filter("doc_id < 100"))


def test_skips_distance_checks_for_short_texts_and_unknown_languages(spark, references):
    rows = [
        (1, generate_text(1, 60), "en"),
        (2, "WHY SO LOUD", "en"),
        (3, LOW_QUALITY_TEXTS["keywords"], "fi"),
    ]
    rules = QualityRules(min_words=1, min_words_compared=80)
    short, tiny, unknown_lang = sorted(
        judge_quality(documents(spark, rows), references, rules).collect()
    )
    assert short.class_distance is not None and short.word_distance is None
    assert (
        tiny.class_distance,
        unknown_lang.class_distance,
        unknown_lang.word_distance,
    ) == (None, None, None)
    assert short.kept and tiny.kept and unknown_lang.kept


def test_keeps_short_text_with_one_long_number(spark, references):
    assert (
        judge_quality(
            documents(spark, [(1, f"{generate_text(1, 55)} {2**160}")]), references
        )
        .first()
        .kept
    )


def test_low_quality_duplicates_do_not_skew_references(spark):
    duplicates = [(100 + i, LOW_QUALITY_TEXTS["table"]) for i in range(60)]
    docs_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCS + duplicates + EDGE_CASE_ROWS)
    )
    for filtered_df in (
        drop_low_quality(docs_df, fit_references(docs_df)),
        drop_low_quality(docs_df),
    ):
        assert filtered_df.columns == docs_df.columns and collect_row_counts(
            filtered_df.select("doc_id", "text", "lang")
        ) == Counter(CLEAN_DOCS)


def test_low_quality_near_duplicates_do_not_skew_references(spark):
    near_duplicates = [
        (100 + i, f"{LOW_QUALITY_TEXTS['table']} {i}") for i in range(200)
    ]
    assert collect_row_counts(
        drop_low_quality(documents(spark, CLEAN_DOCS + near_duplicates))
    ) == Counter(CLEAN_DOCS)


def test_precomputed_references_avoid_shuffle(spark, references):
    docs_df = spark.range(9).selectExpr(
        "id AS doc_id", "string(id) AS text", "'en' AS lang"
    )
    assert "Exchange" not in get_executed_plan(
        judge_quality(docs_df, references)
    ) + get_executed_plan(drop_low_quality(docs_df, references))


def test_handles_empty_input_and_empty_references(spark):
    empty_df = documents(spark, [])
    assert fit_references(empty_df) == []
    assert (
        judge_quality(empty_df).collect() == drop_low_quality(empty_df).collect() == []
    )
    assert drop_low_quality(documents(spark, CLEAN_DOCS[:2]), []).count() == 2


def test_job_matches_reference_counts_and_sample_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    quality_df = jobs.judge_document_quality(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(quality_df))
    rows_by_id = {row.doc_id: row for row in quality_df.collect()}
    assert {tuple(row[:7]) for row in rows_by_id.values()} == {
        reference_counts(*row) for row in sample_texts.items()
    }
    labelled = [
        (rows_by_id[label["doc_id"]], label["quality"] == 1) for label in sample_labels
    ]
    assert all(
        row.kept == (is_good and not row.base_failed) for row, is_good in labelled
    )
