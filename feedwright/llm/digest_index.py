"""Exact deduplication against a persistent index of text digests. Runs entirely in the JVM."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, sha2, struct, unhex

from feedwright.errors import SpecError
from feedwright.llm.columns import (
    long_id,
    repeat_rows,
    materialize,
    text_or_empty,
    drop_duplicate_rows,
)
from feedwright.operators.skew import salted_left_join
from feedwright.session import qualify_path

# Every row stores the bucket count. A constant column costs almost nothing in Parquet and makes the index self-describing.
_INDEX_SCHEMA = "digest binary, keep_id long, buckets int"


class DigestIndex:
    """A Parquet index at ``location`` that maps the SHA-256 of every text seen so far to the id of its retained row.

    The files are bucketed and sorted by digest, so only the incoming batch's digests are shuffled, never the index. A
    new index has ``buckets`` buckets, by default one per shuffle partition; use about one per 10 million expected
    texts. The index can be reopened in any later session. Add only one batch at a time.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        self._location = qualify_path(spark, location)
        existing_buckets = self._stored_buckets()
        if existing_buckets and buckets and existing_buckets != buckets:
            raise SpecError(
                f"the index in {location} has {existing_buckets} buckets, not {buckets}"
            )
        self.buckets = (
            existing_buckets
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the digests of new texts in ``docs`` to the index and return a deduplication result for every row.

        Output columns: ``doc_id``, ``keep_id``, ``group_size`` (rows in the batch with that text), ``kept`` and
        ``text_sha256``. Texts are compared byte for byte. For a new text, the row with the largest ``doc_id`` is kept;
        an indexed text keeps its existing id. The operation is idempotent: adding a batch again, even after a failure,
        changes nothing and returns the same results.

        Null text is treated as empty, and long texts are hashed in full. A null ``doc_id`` is kept only if its group
        has no other id. Rows with the same id and text each get a result, and at most one is kept. Other columns are
        ignored; empty input produces empty output.
        """
        doc_digests = materialize(
            docs.groupBy(long_id(), _digest()).agg(count("*").alias("copies")),
            "digests",
        )
        groups = doc_digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
        )
        groups = materialize(groups, "digest-groups")
        with self.table() as table_name:
            self.unseen(groups, table_name).select(
                "digest", "keep_id", lit(self.buckets)
            ).write.insertInto(table_name)
            indexed = self._merge_join(groups.drop("keep_id"), table_name, "inner")
            keep_ids = materialize(
                indexed.select(_hex_digest(), "keep_id", "group_size"), "keepers"
            )
        joined = repeat_rows(
            salted_left_join(
                doc_digests.select("doc_id", "copies", _hex_digest()),
                keep_ids,
                "text_sha256",
            ),
            "copies",
        )
        is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (col("copy") == 0)
        return joined.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """``add`` the batch and return it without duplicates, preserving all columns regardless of their names."""
        key = struct("doc_id", unhex("text_sha256").alias("digest"))
        duplicates = (
            self.add(docs)
            .filter(~col("kept"))
            .select(key, col("doc_id").eqNullSafe(col("keep_id")))
        )
        return drop_duplicate_rows(docs, struct(long_id(), _digest()), duplicates)

    def unseen(self, digests: DataFrame, table_name: str) -> DataFrame:
        """Return rows whose ``digest`` is not indexed, partitioned by bucket. ``table_name`` comes from ``table()``."""
        return self._merge_join(digests, table_name, "left_anti")

    @contextmanager
    def table(self) -> Iterator[str]:
        """Register the index as a table for one ``with`` block, as Spark only reads bucketing specs from the catalog.

        The table is external, so dropping it does not delete any files.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _merge_join(self, digests: DataFrame, table_name: str, how: str) -> DataFrame:
        return digests.repartition(self.buckets, "digest").join(
            self._spark.table(table_name).hint("merge"), "digest", how
        )

    def _stored_buckets(self) -> int | None:
        try:
            first_row = (
                self._spark.read.schema(_INDEX_SCHEMA)
                .parquet(self._location)
                .select("buckets")
                .first()
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return first_row and first_row.buckets


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _hex_digest() -> Column:
    return lower(F.hex("digest")).alias("text_sha256")
