"""Reconcile the rows read back from a delivery against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from feedwright.errors import BundleError
from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.functions.columns import named
from feedwright.functions.encoding import normalize_as_delivered


def diff_rows(
    source: DataFrame, delivered: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Return the rows whose counts differ, with ``surplus`` as the delivered count minus the source count.

    Ignores differences the format cannot preserve: surrounding whitespace, empty versus null, and fractional seconds.
    """
    grouped = _union_with_sign(source, delivered, dialect).groupBy(
        *map(named, source.columns)
    )
    return grouped.agg(F.sum("_sign").alias("surplus")).filter(col("surplus") != 0)


def require_same_rows(
    source: DataFrame, delivered: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> None:
    """Raise BundleError if the delivery differs from its source.

    The two are compared by row count and by a sum of 64-bit row hashes, which shuffles one row per task. Only if those
    disagree are the rows themselves shuffled, to name one that differs.
    """
    if source.dtypes != delivered.dtypes:
        raise BundleError(
            f"the delivery has the columns {delivered.dtypes} instead of {source.dtypes}"
        )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        *(
            expr
            for name in source.columns
            for expr in (named(name), named(name).isNull())
        )
    )
    sign = col("_sign")
    if any(
        _union_with_sign(source, delivered, dialect)
        .agg(F.sum(sign), F.sum(row_hash.cast("decimal(20,0)") * sign))
        .first()
    ):
        example = diff_rows(source, delivered, dialect).first()
        raise BundleError(f"the delivery differs from its source, as in {example}")


def _union_with_sign(
    source: DataFrame, delivered: DataFrame, dialect: Dialect
) -> DataFrame:
    expected = source.select(
        *(normalize_as_delivered(field, dialect) for field in source.schema),
        lit(-1).alias("_sign"),
    )
    return expected.union(delivered.withColumn("_sign", lit(1)))
