"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and ``pages`` (page_id, url, html).
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from feedwright import storage
from feedwright.errors import SpecError
from feedwright.llm import bpe
from feedwright.llm.digest_index import DigestIndex
from feedwright.llm.html_text import extract_main_text
from feedwright.llm.licenses import scan_licenses
from feedwright.llm.packing import assemble_sequences, pack_by_retrieval
from feedwright.llm.quality import judge_quality
from feedwright.llm.simhash import group_near_duplicates
from feedwright.llm.token_counts import count_tokens
from feedwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from feedwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    contains_any_word,
)
from feedwright.session import new_shared_location
from feedwright.sources.tables import read_table

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
ROUND_TRIP_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 4096
CONTEXT_LENGTH = 1024
EOS_TOKEN_ID = 0
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
NUM_FOLDS = 5
BASE_PHRASES = ("mit license", "apache license", "general public license")
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# A URL containing any of these words counts towards blocking its URL template.
SUSPECT_URL_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the model's context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a text quality model per language and flag whether each document should be kept."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the layout."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return the padded token ids of each training sequence."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return assemble_sequences(
        pack_by_retrieval(docs, tokenizer_path, CONTEXT_LENGTH, EOS_TOKEN_ID),
        CONTEXT_LENGTH,
        EOS_TOKEN_ID,
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, HAMMING_RADIUS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def digest_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparison with another tokenizer's output."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, resolve_tokenizer_path(ROUND_TRIP_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add the documents to the digest index in ``index_dir``, or to a new one, and flag which are kept."""
    return open_index(spark, index_dir).add(read_table(spark, data_dir, "documents"))


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licences and report the word positions of the three most common ones."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    with_base_notices = scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES))
    )
    return with_base_notices.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_labels(col("base.label")).alias("base_labels"),
        _join_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def score_documents_for_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training for evaluation."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL. URL templates are labelled using ``SUSPECT_URL_WORDS``."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        URL_RULES,
        contains_any_word(col("url"), SUSPECT_URL_WORDS),
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum instead of its token ids."""
    return pack_by_retrieval(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        CONTEXT_LENGTH,
        EOS_TOKEN_ID,
    ).drop("ids")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def open_index(spark: SparkSession, index_dir: str | None = None) -> DigestIndex:
    return DigestIndex(spark, index_dir or new_shared_location(spark, "digest-index"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SpecError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return storage.join(directory, filename)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def _join_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
