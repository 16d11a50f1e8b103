"""Learns, for every host, a tree of path templates such as ``shop.example/item/*/{n}.html``.

The tree is built one level at a time for all hosts together, from counts per distinct path. No step collects a host's
paths in a single task, so the crawl can be arbitrarily skewed by host.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    when,
)

from feedwright.llm.columns import materialize
from feedwright.operators.skew import salted_left_join
from feedwright.session import scratch_tables

_COUNT_COLUMNS = ("urls", "labelled", "bad")
_UUID = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_HEX_DIGEST = r"(?=\d*+[a-f])[0-9a-f]{12,}+"
_IDENTIFIER = rf"(?i)(?<![0-9a-z])(?:{_UUID}|{_HEX_DIGEST})(?![0-9a-z])"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging branches into wildcards and for rejecting templates.

    A branch with fewer than ``min_support`` URLs is rare; ``min_fan_out`` or more rare siblings merge into a wildcard.
    Other siblings merge if each has at least ``min_labels`` labels, their bad-label rates round to the same multiple of
    ``1 / grades``, and each is within ``max_z`` standard errors of the rest. Full paths are used unless ``max_depth``
    is set, in which case deeper levels collapse into a single wildcard.

    Purity is the bad-label rate smoothed with ``prior_labels`` pseudo-counts at the host's rate, where an unlabelled
    URL counts as half bad. The prior rate is at least 0.5, so a clean host cannot mask a bad branch.
    """

    min_support: int = 5
    min_fan_out: int = 8
    min_labels: int = 5
    grades: int = 4
    max_z: float = 2.58
    max_depth: int | None = None
    prior_labels: float = 4.0
    rejected_purity: float = 0.8


def path_shape(host: Column, path: Column, settings: TreeSettings) -> Column:
    """Join the host and path segments with slashes, masking identifiers as ``{id}`` and numbers as ``{n}``."""
    escaped_path = replace(path, lit("*"), lit("{star}"))
    masked_path = regexp_replace(
        regexp_replace(escaped_path, _IDENTIFIER, "{id}"), r"\d+", "{n}"
    )
    segments = array_remove(split(masked_path, "/"), "")
    if settings.max_depth is None:
        return concat_ws("/", host, segments)
    trailing_wildcard = when(size(segments) > settings.max_depth, "**")
    return concat_ws(
        "/", host, F.slice(segments, 1, settings.max_depth), trailing_wildcard
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Map each ``shape`` to its ``template`` and that template's ``urls``, ``labelled``, ``bad`` and ``purity``.

    The input must have a ``shape`` column from ``path_shape`` and a ``bad`` column that is null for unlabelled URLs.
    """
    shape_counts = urls.groupBy("shape").agg(
        count("*").alias("urls"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    segments = split("shape", "/")
    host_bad_rate = (F.sum("bad") + (F.sum("urls") - F.sum("labelled")) / 2) / F.sum(
        "urls"
    )
    prior_bad = settings.prior_labels * greatest("host_share", lit(0.5))
    purity = try_divide(col("bad") + prior_bad, col("labelled") + settings.prior_labels)
    with scratch_tables(urls.sparkSession) as persist:
        leaves = persist(shape_counts.withColumn("template", segments[0]))
        level, depth = 1, leaves.agg(F.max(size(segments))).first()[0] or 1
        while level < depth and (
            branch_level := _find_next_branch_level(leaves, segments, level)
        ):
            leaves = persist(
                _extend_templates(
                    _extend_unbranched_levels(leaves, segments, level, branch_level),
                    get(segments, branch_level),
                    settings,
                    persist,
                )
            )
            level = branch_level + 1
        leaves = _extend_unbranched_levels(leaves, segments, level, depth).withColumn(
            "host", segments[0]
        )
        host_rates = leaves.groupBy("host").agg(host_bad_rate.alias("host_share"))
        templates = salted_left_join(
            leaves.groupBy("host", "template").agg(*_sum_counts()), host_rates, "host"
        )
        templates = templates.select(
            "template", *_COUNT_COLUMNS, purity.alias("purity")
        )
        return materialize(
            salted_left_join(leaves.select("shape", "template"), templates, "template"),
            "url-templates",
        )


def _find_next_branch_level(
    leaves: DataFrame, segments: Column, level: int
) -> int | None:
    """Return the first level at or after ``level`` where a template has multiple branches, or None.

    Where a template's paths first diverge, at least one differs from the path that sorts last, so comparing to it suffices.
    """
    suffix = F.slice(segments, level + 1, size(segments)).alias("rest")
    suffixes = leaves.filter(size(segments) > level).select("template", suffix)
    max_suffixes = suffixes.groupBy("template").agg(F.max("rest").alias("last"))
    mismatch_pos = array_position(
        transform("rest", lambda segment, index: segment != get("last", index)), True
    )
    return (
        salted_left_join(suffixes, max_suffixes, "template")
        .agg(F.min(nullif(mismatch_pos, lit(0))) + level - 1)
        .first()[0]
    )


def _extend_unbranched_levels(
    leaves: DataFrame, segments: Column, level: int, end: int
) -> DataFrame:
    """Append all levels in ``[level, end)`` to each template at once. Branches without siblings need no merging."""
    return leaves.withColumn(
        "template",
        concat_ws("/", "template", F.slice(segments, level + 1, end - level)),
    )


def _extend_templates(
    leaves: DataFrame, segment: Column, settings: TreeSettings, persist: Callable
) -> DataFrame:
    """Extend each leaf's template with ``segment``, or with the wildcard its branch is merged into."""
    with_branch = leaves.withColumn("branch", concat("template", lit("/"), segment))
    branches = (
        with_branch.filter(segment.isNotNull())
        .groupBy("template", "branch")
        .agg(*_sum_counts())
    )
    is_rare = col("urls") < settings.min_support
    rate_bucket = (
        F.round(settings.grades * try_divide("bad", "labelled"))
        .cast("int")
        .cast("string")
    )
    suffix = when(is_rare, "").when(col("labelled") >= settings.min_labels, rate_bucket)
    candidates = branches.withColumn(
        "wildcard", concat("template", lit("/*"), suffix)
    ).dropna(subset="wildcard")
    candidates = persist(candidates)

    pools = candidates.groupBy("wildcard").agg(
        count("*").alias("members"), *_sum_counts("pool_")
    )
    # Rare branches have too few labels for a z-test. Excluding those that disagree would only bias the wildcard's purity.
    is_similar = (col("members") > 1) & (_branch_z_score() <= settings.max_z)
    should_merge = when(is_rare, col("members") >= settings.min_fan_out).otherwise(
        is_similar
    )
    merged = salted_left_join(candidates, pools, "wildcard").filter(should_merge)
    with_wildcard = salted_left_join(
        with_branch, merged.select("branch", "wildcard"), "branch"
    )
    return with_wildcard.select(
        "shape",
        *_COUNT_COLUMNS,
        coalesce("wildcard", "branch", "template").alias("template"),
    )


def _branch_z_score() -> Column:
    """Return the absolute two-proportion z-score of a branch against the rest of its pool, or 0 if undefined."""
    n_branch = col("labelled")
    n_rest = col("pool_labelled") - col("labelled")
    rate_diff = try_divide("bad", n_branch) - try_divide(
        col("pool_bad") - col("bad"), n_rest
    )
    pooled_rate = try_divide("pool_bad", "pool_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), n_branch) + try_divide(lit(1), n_rest))
    )
    return coalesce(try_divide(F.abs(rate_diff), sqrt(variance)), lit(0.0))


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]
