"""Allows or blocks URLs by explicit rules, falling back to the purity of their path template."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from feedwright.errors import SpecError
from feedwright.llm.columns import ascii_lower, long_id, materialize
from feedwright.llm.url_templates import TreeSettings, learn_templates, path_shape
from feedwright.operators.skew import salted_left_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths that start with ``path`` on ``host`` or any of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise SpecError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_bad`` is the page label; where it is null, the matching rule's verdict is used as the label. The longest
    matching rule applies, with ties going to block rules. An unmatched URL is blocked if the smoothed fraction of
    bad labels in its template is at least ``settings.rejected_purity``, whether or not the URL itself is labelled.

    A null or empty URL, or one without ``://``, gets an empty host and path and is classified normally. Long URLs are
    not truncated. Duplicate rows and rows with a null or duplicate ``page_id`` each produce an output row and each
    count as a label. Other columns are ignored; empty input gives empty output.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        long_id("page_id"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        is_bad.cast("boolean").alias("bad"),
    )
    with_rules = parsed.withColumn(
        "ruling", _match_rule(rules, col("host"), col("path"))
    ).select(*parsed.columns, "ruling.*")
    labelled = with_rules.withColumn("bad", coalesce("bad", col("verdict") == BLOCK))
    urls = materialize(
        labelled.withColumn("shape", path_shape(col("host"), col("path"), settings)),
        "urls",
    )

    templates = learn_templates(urls, settings).select("shape", "template", "purity")
    template_verdict = when(col("purity") >= settings.rejected_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("verdict", template_verdict).alias("verdict")
    return salted_left_join(urls, templates, "shape").select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def contains_any_word(url: Column, words: Sequence[str]) -> Column:
    """Return whether the URL contains any of ``words`` as a whole word, for use as a label in ``classify_urls``.

    Other URLs are labelled good. If unlabelled, they could not outweigh a few incidental matches in a large template.
    """
    return url.rlike(
        f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, words)) or '(?!)'})(?![a-z])"
    )


def _match_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = (
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in rules_by_priority
    )
    return coalesce(*match_exprs, lit(None).cast("struct<rule string, verdict string>"))
