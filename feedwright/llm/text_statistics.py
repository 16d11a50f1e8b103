"""Column expressions for per-text counts and histograms. None is more expensive than sorting the text's words."""

from collections.abc import Callable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from feedwright.llm.columns import let

# In Java regexes, whitespace is the space character and the range from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lowercase and caseless letters, combining marks and whitespace, which make up nearly all of a typical text.
_LOWERCASE_OR_SPACE_PATTERN = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# The rarer character classes: digits, uppercase letters, prose punctuation and all other symbols.
_DIGIT, _CAPITAL, _PUNCTUATION = (
    r"\p{N}",
    r"[\p{Lu}\p{Lt}]",
    r"[\p{P}&&[^#*%&@_/\\{}\[\]]]",
)
_OTHER_CHAR_PATTERN = f"[^{_DIGIT}{_CAPITAL}{_PUNCTUATION}]"


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_word_characters(words: Column) -> Column:
    return length(concat_ws("", words))


def extract_rare_characters(text: Column) -> Column:
    """Remove lowercase and caseless letters, marks and whitespace. The result is short, so it is cheap to scan."""
    # Java matches explicit ASCII characters several times faster than Unicode categories, so remove those first.
    return regexp_replace(
        regexp_replace(text, f"[{ascii_lowercase} ]+", ""),
        _LOWERCASE_OR_SPACE_PATTERN,
        "",
    )


def count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def class_histogram(text: Column, word_chars: Column, rare_chars: Column) -> Column:
    """Count lowercase or caseless letters, whitespace, numbers, uppercase letters, punctuation and other symbols.

    ``rare_chars`` is the output of ``extract_rare_characters``. All digits in a word count as one number, so that a
    single long number or key cannot dominate a short text.
    """
    number_count = when(
        rare_chars.rlike(_DIGIT), regexp_count(text, lit(rf"{_DIGIT}\S*"))
    ).otherwise(0)
    other_counts = (
        count_characters(rare_chars, pattern)
        for pattern in (_CAPITAL, _PUNCTUATION, _OTHER_CHAR_PATTERN)
    )
    return array(
        word_chars - length(rare_chars),
        length(text) - word_chars,
        number_count,
        *other_counts,
    )


def word_counts(words: Column, vocabulary: list[str]) -> Column:
    """Return a map from each ``vocabulary`` word that occurs in ``words`` to its count."""

    def run_length_encode(sorted_words: Column, run_ends: Column) -> Column:
        lengths = transform(
            run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(-1))
        )
        return map_from_arrays(
            transform(run_ends, lambda end: sorted_words[end]), lengths
        )

    def count_sorted_words(sorted_words: Column) -> Column:
        run_ends = _adjacent_match_indices(
            array_append(sorted_words, ""), lambda word, next_word: word != next_word
        )
        return let(run_ends, lambda ends: run_length_encode(sorted_words, ends))

    return let(
        sort_array(F.filter(words, lambda word: word.isin(vocabulary))),
        count_sorted_words,
    )


def word_histogram(counts: Column, word_bins: Column, word_count: Column) -> Column:
    """Sum a ``word_counts`` map by bin, and append the count of all other words."""
    bin_counts = transform(
        word_bins, lambda words: _array_sum(transform(words, lambda word: counts[word]))
    )
    return let(
        bin_counts, lambda values: array_append(values, word_count - _array_sum(values))
    )


def normalize_counts(counts: Column) -> Column:
    def divide_by_total(values: Column) -> Column:
        return let(
            _array_sum(values),
            lambda total: transform(values, lambda count: try_divide(count, total)),
        )

    return let(counts, divide_by_total)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two arrays of probabilities."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(
        greatest(aggregate(terms, lit(0.0), lambda acc, x: acc + x) / 2, lit(0.0))
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines,
        lambda nonblank_lines: size(nonblank_lines)
        - size(array_distinct(nonblank_lines)),
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Each trigram is first encoded as a long, with a short hash in the high bits and its start index in the low bits.
    Sorting these cheaply rules out nearly all trigrams. The remaining candidates are compared as strings.
    """

    def encode_trigrams(second_words: Column) -> Column:
        return transform(
            _drop_first(words, 2),
            lambda third_word, i: shiftleft(
                xxhash64(words[i], second_words[i], third_word), 32
            ).bitwiseOR(i),
        )

    def get_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("words"), start.alias("start"))

    candidates = _filter_to_duplicates(
        let(_drop_first(words, 1), encode_trigrams),
        lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0,
    )
    starts = transform(candidates, lambda code: code.bitwiseAND(0xFFFFFFFF).cast("int"))
    duplicates = _filter_to_duplicates(
        transform(starts, get_trigram), lambda a, b: a["words"] == b["words"]
    )
    word_indices = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(word_indices)))


def _filter_to_duplicates(
    values: Column, are_duplicates: Callable[[Column, Column], Column]
) -> Column:
    """Return the values that have a duplicate in the array. Duplicates must be adjacent after sorting."""

    def select_duplicates(sorted_values: Column) -> Column:
        index_pairs = transform(
            _adjacent_match_indices(sorted_values, are_duplicates),
            lambda i: array(i, i + 1),
        )
        return transform(
            array_distinct(flatten(index_pairs)), lambda i: sorted_values[i]
        )

    return let(sort_array(values), select_duplicates)


def _adjacent_match_indices(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices ``i`` where ``predicate(values[i], values[i + 1])`` is true."""

    def find_matches(items: Column, next_items: Column) -> Column:
        indices = transform(next_items, lambda _, i: i)
        return F.filter(indices, lambda i: predicate(items[i], next_items[i]))

    return let(
        values,
        lambda items: let(
            _drop_first(items, 1), lambda next_items: find_matches(items, next_items)
        ),
    )


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))


def _array_sum(counts: Column) -> Column:
    return aggregate(
        counts, lit(0), lambda total, count: total + coalesce(count, lit(0))
    )
