"""Quality filters based on distribution divergence. They run entirely in the JVM.

Prose in a given language has a fairly stable distribution of character classes and common words. Symbol-heavy text,
all-caps text and keyword lists do not follow it, so they diverge from every language's reference distribution.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode_outer,
    from_json,
    inline,
    length,
    lit,
    map_entries,
    percentile,
    posexplode,
    rint,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedwright.errors import SpecError
from feedwright.llm import text_statistics as stats
from feedwright.llm.columns import (
    let,
    long_id,
    materialize,
    text_or_empty,
    exclude_keys,
)

MAX_LANGUAGES = 1000

_REFERENCES_TYPE = "array<struct<word_bins array<array<string>>, word_shares array<double>, class_shares array<double>>>"
_SHARE_DIGITS = 4
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WordBins = list[list[str]]


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and settings for fitting language references.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them are
    in repeated trigrams. Comparing character classes requires at least ``min_chars_compared`` characters, and comparing
    common words requires at least ``min_words_compared`` words. Histograms of small samples are noisy, so each distance
    threshold is widened by ``chance_allowance`` times the divergence expected from sampling noise alone.

    A language's common words are its ``common_words`` most frequent words of up to ``longest_common_word`` letters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.17
    max_word_distance: float = 0.2
    min_chars_compared: int = 200
    min_words_compared: int = 50
    chance_allowance: float = 3.0
    common_words: int = 20
    longest_common_word: int = 5
    min_reference_docs: int = 10


@dataclass(frozen=True)
class LanguageReference:
    """Reference word and character class distributions for one language.

    ``word_bins`` groups the common words by rank into bins of size 1, 2, 4 and so on. By Zipf's law the bins have similar
    total counts, even in a short text. ``word_shares`` has one share per bin, plus a final share for all other words.
    """

    lang: str
    word_bins: list[list[str]]
    word_shares: list[float]
    class_shares: list[float]


def judge_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's text statistics, distances to the nearest references, and ``kept`` flag.

    The output columns are ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept``, ``class_distance`` and ``word_distance``. A distance equal to its threshold passes. The
    nearest reference is used, so a null or mislabeled ``lang`` is harmless. A distance is null and never causes a
    rejection if the text is too short to compare, or if ``lang`` names a language without a reference.

    Passing ``references`` avoids any shuffle. Otherwise they are fitted to ``docs`` as in ``fit_references``; each text
    is profiled once, and the materialized profiles are reused for both fitting and evaluation.

    Null or empty texts have no words and fail the base rules; long texts are not truncated. Every input row produces one
    output row, including duplicate rows and rows with a null or duplicate ``doc_id``. Other columns are ignored, and
    empty input produces empty output.
    """
    return _evaluate_quality(docs, references, rules).drop("row_hash")


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that ``judge_quality`` marks as ``kept``, preserving all columns regardless of their names."""
    if references is not None:
        profile = _text_profile(
            _build_vocabulary(reference.word_bins for reference in references)
        )
        return docs.filter(_quality_verdict(profile, references, rules)["kept"])
    rejected = (
        _evaluate_quality(docs, None, rules)
        .filter(~col("kept"))
        .select(struct("doc_id", "row_hash").alias("key"))
    )
    return exclude_keys(
        docs,
        struct(long_id(), _row_hash()),
        materialize(rejected.distinct(), "rejected"),
    )


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` with at least ``min_reference_docs`` distinct texts long enough to compare.

    Each share is the median over those texts. Texts are deduplicated by their common word counts, which removes exact
    duplicates and most near-duplicates. The corpus therefore need not be clean, as long as most of a language's distinct
    texts are prose. Rows with a null ``lang`` are excluded.
    """
    bins_by_lang = _find_common_words(docs, rules)
    return _fit_from_profiles(
        _profile_documents(docs, _build_vocabulary(bins_by_lang.values())),
        bins_by_lang,
        rules,
    )


def _evaluate_quality(
    docs: DataFrame, references: Sequence[LanguageReference] | None, rules: QualityRules
) -> DataFrame:
    if references is None:
        bins_by_lang = _find_common_words(docs, rules)
        profiles = materialize(
            _profile_documents(docs, _build_vocabulary(bins_by_lang.values())),
            "text-profiles",
        )
        references = _fit_from_profiles(profiles, bins_by_lang, rules)
    else:
        profiles = _profile_documents(
            docs, _build_vocabulary(reference.word_bins for reference in references)
        )
    return profiles.select(
        "doc_id",
        "row_hash",
        inline(array(_quality_verdict(col("profile"), references, rules))),
    )


def _find_common_words(docs: DataFrame, rules: QualityRules) -> dict[str, _WordBins]:
    """Return the most frequent short words (case-sensitive), binned by rank, for each language with enough documents."""
    doc_counts = docs.filter(col("lang").isNotNull()).groupBy("lang").count()
    languages = [
        row.lang
        for row in doc_counts.filter(col("count") >= rules.min_reference_docs).take(
            MAX_LANGUAGES + 1
        )
    ]
    if len(languages) > MAX_LANGUAGES:
        raise SpecError(
            f"the column lang has more than {MAX_LANGUAGES} frequent values, so it holds no languages"
        )
    word_col = explode_outer(split("text", " ")).alias("word")
    words = docs.filter(col("lang").isin(languages)).select("lang", word_col)
    is_candidate = (length("word") <= rules.longest_common_word) & col("word").rlike(
        r"\A[\p{L}\p{M}]+\z"
    )
    counts = words.filter(is_candidate).groupBy("lang", "word").count()
    rank = (
        row_number()
        .over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
        .alias("rank")
    )
    top_words = counts.select("lang", rank, "word").filter(
        col("rank") <= rules.common_words
    )
    words_by_lang = {}
    for lang, _, word in sorted(top_words.collect()):
        words_by_lang.setdefault(lang, []).append(word)
    return {
        lang: _bin_by_rank(ranked_words) for lang, ranked_words in words_by_lang.items()
    }


def _bin_by_rank(ranked_words: list[str]) -> _WordBins:
    return [
        ranked_words[2**power - 1 : 2 * 2**power - 1]
        for power in range(len(ranked_words).bit_length())
    ]


def _build_vocabulary(language_bins: Iterable[_WordBins]) -> list[str]:
    return sorted(
        {word for word_bins in language_bins for words in word_bins for word in words}
    )


def _profile_documents(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    return docs.select(
        long_id(), _row_hash(), "lang", _text_profile(vocabulary).alias("profile")
    )


def _row_hash() -> Column:
    """Hash the columns that determine a row's quality verdict."""
    return xxhash64(text_or_empty(), "lang").alias("row_hash")


def _text_profile(vocabulary: list[str]) -> Column:
    """Return all statistics for a text as one compact struct."""
    text = text_or_empty()

    def build_profile(words: Column, word_chars: Column, rare_chars: Column) -> Column:
        return struct(
            length(text).alias("n_chars"),
            size(words).alias("n_words"),
            word_chars.alias("word_chars"),
            stats.count_characters(rare_chars, stats.SYMBOL_PATTERN).alias("n_symbols"),
            stats.count_duplicate_lines(text).alias("n_dup_lines"),
            stats.count_repeated_words(words).alias("n_repeat_words"),
            stats.class_histogram(text, word_chars, rare_chars).alias("classes"),
            stats.word_counts(words, vocabulary).alias("common"),
        )

    def profile_words(words: Column) -> Column:
        char_stats = struct(
            stats.count_word_characters(words).alias("chars"),
            stats.extract_rare_characters(text).alias("rare"),
        )
        return let(
            char_stats,
            lambda fields: build_profile(words, fields["chars"], fields["rare"]),
        )

    return let(stats.extract_words(text), profile_words)


def _fit_from_profiles(
    profiles: DataFrame, bins_by_lang: dict[str, _WordBins], rules: QualityRules
) -> list[LanguageReference]:
    word_bins = _json_literal(bins_by_lang, "map<string, array<array<string>>>")[
        col("lang")
    ]

    def concat_histograms(profile: Column) -> Column:
        shares = concat(_word_shares(profile, word_bins), _class_shares(profile))
        return when(
            _has_enough_words(profile, rules) & _has_enough_chars(profile, rules),
            shares,
        )

    # Each task shuffles only one row per group of duplicates.
    dedup_window = Window.partitionBy("lang", xxhash64(map_entries("profile.common")))
    row_num = row_number().over(dedup_window.orderBy("row_hash"))
    deduplicated = (
        profiles.filter(col("lang").isin(list(bins_by_lang)))
        .withColumn("place", row_num)
        .filter(col("place") == 1)
    )
    # Round the shares so each median is computed from a frequency table of bounded size.
    share_counts = (
        deduplicated.select(
            "lang",
            posexplode(let(col("profile"), concat_histograms)).alias("bin", "share"),
        )
        .groupBy("lang", "bin", rint(col("share") * 10**_SHARE_DIGITS).alias("share"))
        .count()
    )
    medians = share_counts.groupBy("lang", "bin").agg(
        percentile("share", 0.5, col("count")).alias("median"),
        F.sum("count").alias("docs"),
    )
    ordered_medians = sort_array(collect_list(struct("bin", "median")))["median"]
    median_rows = (
        medians.filter(col("docs") >= rules.min_reference_docs)
        .groupBy("lang")
        .agg(ordered_medians)
        .collect()
    )
    return [
        _build_reference(lang, bins_by_lang[lang], values)
        for lang, values in sorted(median_rows)
    ]


def _build_reference(
    lang: str, word_bins: _WordBins, medians: list[float]
) -> LanguageReference:
    parts = medians[: len(word_bins) + 1], medians[len(word_bins) + 1 :]
    return LanguageReference(
        lang,
        word_bins,
        *([median / (sum(part) or 1) for median in part] for part in parts),
    )


def _class_shares(profile: Column) -> Column:
    return stats.normalize_counts(profile["classes"])


def _word_shares(profile: Column, word_bins: Column) -> Column:
    return stats.normalize_counts(
        stats.word_histogram(profile["common"], word_bins, profile["n_words"])
    )


def _has_enough_chars(profile: Column, rules: QualityRules) -> Column:
    return profile["n_chars"] >= max(rules.min_chars_compared, 1)


def _has_enough_words(profile: Column, rules: QualityRules) -> Column:
    return profile["n_words"] >= max(rules.min_words_compared, 1)


def _quality_verdict(
    profile: Column, references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    """Return the output columns of ``judge_quality``, except ``doc_id``, as one struct."""
    references_col = _json_literal(
        [asdict(reference) for reference in references], _REFERENCES_TYPE
    )
    has_reference = col("lang").isNull() | col("lang").isin(
        [reference.lang for reference in references]
    )
    n_class_bins = max(
        (len(reference.class_shares) for reference in references), default=1
    )
    n_word_bins = max(
        (len(reference.word_shares) for reference in references), default=1
    )

    def compute_min_distances(metrics: Column) -> Column:
        class_distances = let(
            _class_shares(metrics),
            lambda shares: transform(
                references_col,
                lambda ref: stats.jensen_shannon_distance(shares, ref["class_shares"]),
            ),
        )
        word_distances = transform(
            references_col,
            lambda ref: stats.jensen_shannon_distance(
                _word_shares(metrics, ref["word_bins"]), ref["word_shares"]
            ),
        )
        return struct(
            when(
                has_reference & _has_enough_chars(metrics, rules),
                array_min(class_distances),
            ).alias("class_distance"),
            when(
                has_reference & _has_enough_words(metrics, rules),
                array_min(word_distances),
            ).alias("word_distance"),
        )

    def exceeds_threshold(
        distance: Column, threshold: float, n_bins: int, sample_size: Column
    ) -> Column:
        sampling_noise = try_divide(lit((n_bins - 1) / (8 * log(2))), sample_size)
        return coalesce(
            distance > sqrt(threshold**2 + rules.chance_allowance * sampling_noise),
            lit(False),
        )

    def apply_rules(metrics: Column, distances: Column) -> Column:
        counts = {name: metrics[name].cast("long") for name in _BASE_COUNTS}
        too_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        base_failed = (metrics["n_words"] < rules.min_words) | too_repetitive
        class_failed = exceeds_threshold(
            distances["class_distance"],
            rules.max_class_distance,
            n_class_bins,
            metrics["n_chars"],
        )
        word_failed = exceeds_threshold(
            distances["word_distance"],
            rules.max_word_distance,
            n_word_bins,
            metrics["n_words"],
        )
        return struct(
            *(count.alias(name) for name, count in counts.items()),
            base_failed.alias("base_failed"),
            (~(base_failed | class_failed | word_failed)).alias("kept"),
            *(
                distances[name].alias(name)
                for name in ("class_distance", "word_distance")
            ),
        )

    return let(
        profile,
        lambda metrics: let(
            compute_min_distances(metrics),
            lambda distances: apply_rules(metrics, distances),
        ),
    )


def _json_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
