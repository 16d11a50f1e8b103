"""Column expressions for matching and parsing bundle file names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    substring,
    when,
)

from feedwright.formats import bundle
from feedwright.functions.columns import literal_pattern, matches_fully

_STAMP_LENGTH = 10
_BASE_PATTERN = rf"(?s:.+){literal_pattern(bundle.BASE_INFIX)}[0-9]{{{_STAMP_LENGTH}}}"


def filter_bundle_files(files_df: DataFrame) -> DataFrame:
    """Filter to bundle files by ``file_name`` and add ``kind``, ``base``, ``stem`` and ``run_rk`` columns."""
    name, base = col("file_name"), col("base")
    return (
        files_df.filter(is_bundle_file(name, *bundle.FILE_KINDS))
        .withColumns(_parse_kind_and_base(name))
        .withColumns({"stem": extract_stem(base), "run_rk": extract_run_stamp(base)})
    )


def is_bundle_file(name: Column, *kinds: str) -> Column:
    """Check whether ``name`` matches the bundle file name pattern for any of ``kinds``."""
    affixes = (bundle.AFFIXES[kind] for kind in kinds)
    return matches_fully(
        name,
        "|".join(_BASE_PATTERN.join(map(literal_pattern, pair)) for pair in affixes),
    )


def extract_base(name: Column) -> Column:
    """Extract the base name from a file name, returning null for non-bundle files."""
    return when(
        is_bundle_file(name, *bundle.FILE_KINDS), _parse_kind_and_base(name)["base"]
    )


def extract_stem(base: Column) -> Column:
    return left(base, length(base) - (len(bundle.BASE_INFIX) + _STAMP_LENGTH))


def extract_run_stamp(base: Column) -> Column:
    return substring(base, -_STAMP_LENGTH, _STAMP_LENGTH)


def extract_run_day(run_rk: Column) -> Column:
    """Extract the ``yyMMdd`` part of a run stamp."""
    return run_rk.substr(1, 6)


def build_file_name(base: Column, kind: str) -> Column:
    prefix, suffix = bundle.AFFIXES[kind]
    return concat(lit(prefix), base, lit(suffix))


def agg_for_kind(kind: str, column: str) -> Column:
    """Return an aggregate that selects ``column`` from a bundle's file of the given kind, or null if it is missing."""
    return F.max(when(col("kind") == kind, col(column)))


def _parse_kind_and_base(name: Column) -> dict[str, Column]:
    kind_exprs, base_exprs = [], []
    for kind, (prefix, suffix) in bundle.AFFIXES.items():
        is_kind = name.startswith(prefix) & name.endswith(suffix)
        kind_exprs.append(when(is_kind, kind))
        base_exprs.append(
            when(
                is_kind,
                substring(name, len(prefix) + 1, length(name) - len(prefix + suffix)),
            )
        )
    return {"kind": coalesce(*kind_exprs), "base": coalesce(*base_exprs)}
