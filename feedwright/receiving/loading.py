"""Load verified bundles into tables, either appending every record or upserting the latest state of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.formats.dialect import LEGACY_DIALECT, Dialect
from feedwright.frames import as_schema
from feedwright.functions.columns import named
from feedwright.operators.batch_table import BatchTable, UpsertTable
from feedwright.receiving.intake import is_verdict_row, ingest_bundles
from feedwright.session import qualify_path, scratch_tables

_ROWS = "rows"
_REJECTED = "rejected_records"
_BUNDLES = "bundles"


class BundleLoader:
    """Appends each valid bundle's records to a table exactly once, and quarantines invalid bundles and records.

    Rows, rejected records and bundle verdicts are partitions of one table. Each load is a single write, so it is
    atomic and parses each record only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        partition_by: Sequence[str] = (),
        dialect: Dialect = LEGACY_DIALECT,
    ):
        self._schema = schema
        self._key = key
        self._dialect = dialect
        finding_type = (
            "struct<base string, record_no bigint, record string, reason string>"
        )
        table_schema = f"section string, stem string, run_rk string, {schema.toDDL()}, finding {finding_type}"
        self._table = BatchTable(
            spark, folder, table_schema, ["section", *partition_by]
        )

    def load(self, files: DataFrame) -> None:
        """Load bundles that are not yet loaded. Rejected bundles are retried, as their files may have since arrived."""
        ingested = ingest_bundles(
            files, self._schema, self._key, self._dialect, known=self._accepted()
        )
        is_valid_record = ~is_verdict_row() & col("reason").isNull()
        self._table.append(
            ingested.select(
                when(is_valid_record, _ROWS)
                .when(is_verdict_row(), _BUNDLES)
                .otherwise(_REJECTED)
                .alias("section"),
                "stem",
                "run_rk",
                *(
                    when(is_valid_record, col("values")[name]).alias(name)
                    for name in self._schema.names
                ),
                when(
                    ~is_valid_record, struct("base", "record_no", "record", "reason")
                ).alias("finding"),
            )
        )

    def rows(self) -> DataFrame:
        return self._section(_ROWS).drop("section", "finding")

    def rejected_records(self) -> DataFrame:
        return (
            self._section(_REJECTED).select("stem", "run_rk", "finding.*").drop("base")
        )

    def refused_bundles(self) -> DataFrame:
        """Return the ``base`` and each distinct rejection ``reason`` of bundles that have never been accepted."""
        return self._verdicts().distinct().join(self._accepted(), "base", "anti")

    def _accepted(self) -> DataFrame:
        return self._verdicts().filter(col("reason").isNull()).select("base")

    def _verdicts(self) -> DataFrame:
        return self._section(_BUNDLES).select("finding.base", "finding.reason")

    def _section(self, name: str) -> DataFrame:
        return self._table.read().filter(col("section") == name)


class LatestState:
    """A table of the latest values per stem and key, with the first and last run that contained the key.

    Precedence depends only on run timestamp and position in the file, so late and duplicate bundles are safe to merge.
    Merges are incremental: they skip previously merged bundles and only occasionally rewrite the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        dialect: Dialect = LEGACY_DIALECT,
    ):
        self._schema = schema
        self._key = key
        self._dialect = dialect
        folder = qualify_path(spark, folder)
        state_schema = as_schema(
            f"stem string, {schema.toDDL()}, first_run_rk string, last_run_rk string, record_no bigint"
        )
        self._table = UpsertTable(
            BatchTable(spark, storage.join(folder, "state"), state_schema), self._latest
        )
        self._merged = BatchTable(
            spark, storage.join(folder, "merged_bundles"), "base string"
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert the valid records of valid bundles. The previous state stays visible until the write completes.

        Bundles are marked as merged last. A failure before that step merges them again, which is idempotent.
        """
        ingested = ingest_bundles(
            files, self._schema, self._key, self._dialect, known=self._merged.read()
        )
        with scratch_tables(files.sparkSession) as materialize:
            valid = materialize(ingested.drop("record")).filter(col("reason").isNull())
            run_columns = (
                col("run_rk").alias(name) for name in ("first_run_rk", "last_run_rk")
            )
            self._table.upsert(
                valid.filter(~is_verdict_row()).select(
                    "stem", "values.*", *run_columns, "record_no"
                )
            )
            self._merged.append(valid.filter(is_verdict_row()).hint("rebalance"))

    def read(self) -> DataFrame:
        return self._table.read().drop("record_no")

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = (
            named(name) for name in self._schema.names if name != self._key
        )
        grouped = df.groupBy("stem", named(self._key)).agg(
            F.min("first_run_rk").alias("first_run_rk"),
            F.max(struct("last_run_rk", "record_no", *value_columns)).alias("winner"),
        )
        flattened = grouped.select("*", "winner.*")
        return flattened.select(
            "stem",
            *map(named, self._schema.names),
            "first_run_rk",
            "last_run_rk",
            "record_no",
        )
