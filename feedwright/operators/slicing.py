"""Assign rows to named slices in a single scan and encode them as records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    lpad,
    pmod,
    size,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.functions.columns import named
from feedwright.functions.encoding import encode_record
from feedwright.operators.ordering import range_sort, with_positions

STEM_COLUMN = "_stem"
SLICE_SALT_BUCKETS = 8


@dataclass(frozen=True)
class EncodedSlices:
    """Encoded slices that share a schema and dialect. ``records`` has at least the columns ``stem`` and ``record``."""

    records: DataFrame
    schema: StructType
    dialect: Dialect


def assign(df: DataFrame, stem: Column) -> DataFrame:
    """Assign each row to the slice named by ``stem``, dropping rows where it is null."""
    return df.withColumn(STEM_COLUMN, stem).filter(col(STEM_COLUMN).isNotNull())


def fan_out(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Assign each row to every slice whose condition it meets. The OR of the conditions is pushed down to the scan."""
    stems = array(*(when(condition, stem) for stem, condition in conditions.items()))
    return assign(df.filter(reduce(or_, conditions.values())), explode(stems))


def render(
    assigned: DataFrame, dialect: Dialect, keys: Sequence[str] = ()
) -> EncodedSlices:
    """Encode assigned rows, batch or streaming, as ``stem``, the sort ``keys`` (``key_0``, ``key_1``, ...) and ``record``.

    A row assigned an array of stems is encoded once, and its record is then replicated for each stem.
    """
    schema = StructType(
        [field for field in assigned.schema if field.name != STEM_COLUMN]
    )
    key_columns = [named(name).alias(f"key_{index}") for index, name in enumerate(keys)]
    record = encode_record(schema, dialect)
    if isinstance(assigned.schema[STEM_COLUMN].dataType, ArrayType):
        copies = inline(
            arrays_zip(STEM_COLUMN, array_repeat(record, size(STEM_COLUMN)))
        ).alias("_own_stem", "_record")
        assigned, record = assigned.select("*", copies).withColumn(
            STEM_COLUMN, col("_own_stem")
        ), col("_record")
    records = assigned.select(
        col(STEM_COLUMN).alias("stem"), *key_columns, record.alias("record")
    )
    if dialect.legacy and len(schema) == 1:
        records = records.filter(col("record").isNotNull())
    return EncodedSlices(records, schema, dialect)


def encode_slices(
    assigned: DataFrame,
    dialect: Dialect = STANDARD_DIALECT,
    *,
    order_by: Sequence[str] = (),
    gather: bool = False,
) -> EncodedSlices:
    """Encode assigned rows as records. By default there is no shuffle and record order is unspecified.

    ``order_by`` sorts each slice by those columns and then by the record itself, making the output deterministic.
    ``gather`` repartitions by slice, which avoids tiny part files when each task holds rows from many slices.
    In both cases a large slice is still split across many tasks.
    """
    if not order_by:
        return render(_repartition_by_slice(assigned) if gather else assigned, dialect)
    slices = render(assigned, dialect, keys=order_by)
    return replace(slices, records=range_sort(slices.records))


def split_into_volumes(
    df: DataFrame,
    stem: str,
    volume_count: int,
    order_by: Sequence[str],
    dialect: Dialect = STANDARD_DIALECT,
) -> EncodedSlices:
    """Split the sorted rows into equal slices ``<stem>_v01``, ``<stem>_v02``, ..., which are finalized in parallel.

    The records keep their ``volume`` number and their sort keys.
    """
    encoded = encode_slices(assign(df, lit(stem)), dialect, order_by=order_by)
    numbered, row_count = with_positions(encoded.records.drop("stem"))
    volume = expr(f"CAST(position * {volume_count} DIV {max(row_count, 1)} + 1 AS INT)")
    pad_width = max(len(str(volume_count)), 2)
    records = numbered.withColumn("volume", volume).withColumn(
        "stem",
        concat(lit(f"{stem}_v"), lpad(col("volume").cast("string"), pad_width, "0")),
    )
    return replace(encoded, records=records.sortWithinPartitions("stem", "position"))


def _repartition_by_slice(assigned: DataFrame) -> DataFrame:
    """Repartition by slice, salted by input partition ID. Adaptive query execution splits large partitions further."""
    salted = assigned.withColumn(
        "_lane", pmod(spark_partition_id(), lit(SLICE_SALT_BUCKETS))
    )
    return salted.hint("rebalance", STEM_COLUMN, "_lane").drop("_lane")
