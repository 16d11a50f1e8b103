"""Tests for SQL slices on edge cases missing from the sample tables. The malformed JSON is synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from feedwright.jobs import sql_feeds
from feedwright.jobs.expected import load_expected_sql
from feedwright.sources.catalog import run_query
from tests import plain
from tests.plain import assert_rows_equal, count_rows

LIEN_RANKS = {
    '{"lien_rank":2}': 2,
    ' {"lien_rank":\n2} ': 2,
    '{"lien_rank":1,"x":1,"x":2}': 1,
    '{"lien_rank":3,"insurer":[]}': 3,
    '{"lien_rank":null}': None,
    '{"lien_rank":2},7': None,
    '{"lien_rank":2},7]': None,
    '{"lien_rank":2}]': None,
    '{"lien_rank":2} x': None,
    '{"lien_rank":2,"x":': None,
    '{"lien_rank":2,"x":NaN}': None,
    '{"lien_rank":2,"x":"a\nb"}': None,
    '{"lien_rank":2,"x":\'a\'}': None,
    '[{"lien_rank":2}]': None,
}


def test_terms_are_parsed_only_if_entire_string_is_valid_json(spark, odd_dir, tmp_path):
    rows = [
        {"collateral_id": index, "terms": terms}
        for index, terms in enumerate(LIEN_RANKS)
    ]
    table = pa.Table.from_pylist(rows, pq.read_schema(f"{odd_dir}/collateral.parquet"))
    pq.write_table(table, tmp_path / "collateral.parquet")
    actual_rows = sorted(
        sql_feeds.export_collateral_terms(spark, str(tmp_path)).collect()
    )
    assert dict(zip(LIEN_RANKS, (row.lien_rank for row in actual_rows))) == LIEN_RANKS


def test_outlier_rate_dates_do_not_inflate_lookup_table(spark, odd_dir, tmp_path):
    rates, exposures = (
        pq.read_table(f"{odd_dir}/{name}.parquet") for name in ("fx_rates", "exposures")
    )
    outliers = [
        dict(
            currency=currency,
            rate_dt=day,
            usd_rate=Decimal(3),
            published_ts=plain.RUN_TIME,
        )
        for currency in set(rates["currency"].to_pylist())
        for day in (date(1900, 1, 1), date(9999, 12, 31))
    ]
    pq.write_table(
        pa.concat_tables([rates, pa.Table.from_pylist(outliers, rates.schema)]),
        tmp_path / "fx_rates.parquet",
    )
    pq.write_table(exposures, tmp_path / "exposures.parquet")
    job = sql_feeds.export_dollar_amounts
    assert_rows_equal(
        count_rows(job(spark, str(tmp_path))),
        count_rows(plain.query(tmp_path, load_expected_sql(job))),
    )
    lookup_df = run_query(spark, sql_feeds.load_slice_sql("rates_in_force"))
    assert (
        0
        < lookup_df.count()
        <= len(count_rows(exposures.select(["currency", "day_rk"])))
    )
