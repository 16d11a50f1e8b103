"""Parse each data file using its own header, since senders add, drop and reorder columns between runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from feedwright.formats.dialect import Dialect
from feedwright.functions.decoding import (
    fitting_value,
    field_validation_error,
    parse_value,
    split_fields,
    with_fields,
)
from feedwright.operators.staged_text import TORN, WRONG_FIELD_COUNT
from feedwright.sources.gzipped import explode_block_records


def parse_by_header(
    blocks: DataFrame,
    schema: StructType,
    key: str,
    dialect: Dialect,
    lenient: bool = False,
) -> DataFrame:
    """Parse blocks into one row per data record, adding ``record_no``, ``record``, ``reason`` and ``values``.

    ``values`` is a struct of the ``schema`` columns, with nulls for those missing from the header. ``reason`` is null
    for a valid record, and otherwise torn, wrong_field_count, no_<key> or bad_<column>. Headers are resolved once per
    block. If ``lenient`` is set, only the key must be valid for its type, and other invalid fields become null.
    """
    with_header = blocks.withColumn(
        "names", split_fields(col("header").cast("string"), dialect)
    )
    positions = array(
        *((array_position("names", name) - 1).cast("int") for name in schema.names)
    )
    with_positions = with_header.withColumns(
        {"width": size("names"), "places": positions}
    ).drop("names")
    data_records = explode_block_records(with_positions, dialect.legacy).filter(
        (col("record_no") > 0) | col("torn")
    )
    records = with_fields(data_records, dialect)

    fields = {
        name: get("fields", col("places")[index])
        for index, name in enumerate(schema.names)
    }
    reason = coalesce(
        when(col("torn"), TORN)
        .when(size("fields") != col("width"), WRONG_FIELD_COUNT)
        .when(coalesce(fields[key], lit("")) == "", f"no_{key}"),
        *(
            field_validation_error(fields[column.name], column, dialect)
            for column in schema
            if column.name == key or not lenient
        ),
    )
    parse_field = fitting_value if lenient else parse_value
    values = (
        parse_field(fields[column.name], column.dataType, dialect).alias(column.name)
        for column in schema
    )
    parsed = records.withColumns({"reason": reason, "values": struct(*values)})
    return parsed.drop("width", "places", "torn", "fields")
