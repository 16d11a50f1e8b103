"""Load feed configuration from a YAML or JSON file, or from a pair of tables."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    least,
    length,
    lit,
    replace,
    rtrim,
    when,
)

from feedwright import storage
from feedwright.errors import SpecError
from feedwright.formats import bundle
from feedwright.plans import spec
from feedwright.plans.spec import FeedSpec


def parse_config(
    config: Mapping[str, Any], variables: Mapping[str, str] | None = None
) -> list[FeedSpec]:
    """Parse feed specs from a mapping of feed name to settings."""
    return [
        FeedSpec.from_mapping(name, settings or {}, variables)
        for name, settings in config.items()
    ]


def read_config(
    path: str, variables: Mapping[str, str] | None = None
) -> list[FeedSpec]:
    """Read feed specs from a configuration file, parsed as YAML unless the path ends in ``.json``."""
    text = storage.read_text(path)
    if path.endswith(".json"):
        return parse_config(json.loads(text), variables)
    try:
        import yaml
    except ImportError as error:
        raise SpecError(
            f"reading {path} needs PyYAML; a .json file does not"
        ) from error
    return parse_config(yaml.safe_load(text) or {}, variables)


def config_from_tables(
    feeds_df: DataFrame, slices_df: DataFrame, variables: Mapping[str, str]
) -> list[FeedSpec]:
    """Build feed specs from a settings table and a table of ``slice_id``, ``stem`` and ``sql_text``.

    The tables are matched on ``feed_name``. Both are small enough to collect to the driver: they are maintained by
    hand, and each row becomes a Spark job to submit.
    """
    config = {
        row.feed_name: {name: row[name] for name in spec.REQUIRED_SETTINGS}
        for row in feeds_df.collect()
    }
    for row in slices_df.collect():
        if row.feed_name in config:
            config[row.feed_name].setdefault("sqls", {}).setdefault(row.slice_id, {})[
                row.stem
            ] = row.sql_text
    return parse_config(config, variables)


def find_feed(feeds: Iterable[FeedSpec], name: str) -> FeedSpec:
    for feed in feeds:
        if feed.name == name:
            return feed
    raise SpecError(f"there is no feed named {name!r}")


def check_config_tables(
    feeds_df: DataFrame,
    slices_df: DataFrame,
    variables: Mapping[str, str],
    run_time: datetime,
) -> DataFrame:
    """Validate each configured slice, returning its ``problem`` or, if valid, ``staging_folder`` and ``data_path``."""
    rendered_df = feeds_df.withColumns(
        {
            name: _render_template(col(name), variables)
            for name in spec.TEMPLATED_SETTINGS
        }
    )
    slices_with_counts_df = slices_df.withColumn(
        "stem_count", count("*").over(Window.partitionBy("feed_name", "stem"))
    )
    lengths = [coalesce(length(name), lit(0)) for name in spec.REQUIRED_SETTINGS]
    error_code = (
        when(least(*lengths) == 0, spec.MISSING_VALUE)
        .when(col("stem_count") > 1, spec.DUPLICATE_STEM)
        .when(col("slice_id").isNotNull() & col("sql_text").isNull(), spec.MISSING_SQL)
    )
    stem = coalesce("stem", "table_name")
    staging_folder_name = concat(stem, lit(f"_{run_time:%Y%m%d}"))
    data_file_name = concat(
        stem, lit(bundle.file_name(bundle.build_base_name("", run_time), bundle.DATA))
    )

    def build_path(root_column: str, *segments: Column | str) -> Column:
        return when(
            error_code.isNull(), concat_ws("/", rtrim(root_column, lit("/")), *segments)
        )

    return rendered_df.join(slices_with_counts_df, "feed_name", "left").select(
        "feed_name",
        coalesce("slice_id", lit(spec.WHOLE_TABLE)).alias("slice_id"),
        stem.alias("stem"),
        error_code.alias("problem"),
        build_path("tmp_location", "slice_id", staging_folder_name).alias(
            "staging_folder"
        ),
        build_path("feed_location", data_file_name).alias("data_path"),
    )


def _render_template(template: Column, variables: Mapping[str, str]) -> Column:
    values = {"ENV": "", **variables}
    return reduce(
        lambda text, name: replace(text, lit(f"{{{name}}}"), lit(values[name])),
        values,
        template,
    )
