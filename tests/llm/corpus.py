"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedwright.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "two words",
    "  It's  padded,\n\nand they'll see 12345 \t gaps ",
    "ΟΔΟΣ İstanbul Straße e\N{COMBINING ACUTE ACCENT} 漢字かな 🙂🙂 नमस्ते",
    "a\xa0 b\N{EM SPACE} \nc▁ ▁▁d\x85 e\N{IDEOGRAPHIC SPACE} f\x1c g\x00h",
    "<s>x</s> <|endoftext|> y<|startoftext|>z <|ENDOFTEXT|>",
    "line;\r\nline;\r\n}\r\n",
    "x" * 30_000,
    "Long text with some words, again. " * 6_000,
]
# All edge-case texts, followed by a duplicate row, a duplicate ID, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "one"),
    (5, "another text"),
    (None, "no id"),
    (None, None),
    (None, None),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a b bad base branch component component_id copies copy count digest draw fingerprint host ids keep_id kept key "
    "labels leader n_bytes n_tokens n_words offset path place pretoken row rule score shape shard shares start "
    "template text_hash toxic uses verdict word _lane cell lane pieces profile row_hash step"
).split() + ["with.dot", "with space"]

_FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}▁'.,!<|>1eAΣİß漢🙂",
    *("  ", "the", "ing", "'s", "<|endoftext|>"),
]
edge_case_text_strategy = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)

_COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit sich".split(),
}
_SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve wi zo ker lin mon pra sto tun".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = "en"
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    records = [dict(zip(("doc_id", "text", "lang"), (*row, lang))) for row in rows]
    return create_local_df(spark, records, "doc_id long, text string, lang string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return create_local_df(spark, records, "page_id long, url string, html string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int = 200, lang: str = "en") -> str:
    """Generate sentences that mix synthetic words with common words of ``lang``."""
    rng, sentences = random.Random(seed), []
    for start in range(0, num_words, 10):
        words = [
            (
                rng.choice(_COMMON_WORDS[lang])
                if rng.random() < 0.4
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(min(10, num_words - start))
        ]
        sentences.append(" ".join(words).capitalize() + ".")
    return " ".join(sentences)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
