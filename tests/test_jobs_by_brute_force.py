"""Test jobs with no SQL equivalent against Python reference implementations or their guaranteed bounds."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import Decimal
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedwright.jobs import (
    audits,
    bulk_feeds,
    commands,
    deliveries,
    rendering,
    staging_area,
    streams,
)
from feedwright.jobs.expected import load_expected_sql
from tests import plain
from tests.plain import assert_rows_equal, count_rows, md5, try_decompress

COLUMN_PARSERS = {
    "exposure_id": (r"-?\d+", int),
    "amount": (r"-?\d+\.\d\d", Decimal),
    "updated_ts": (
        r"\S{10} \S{8}",
        lambda text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc),
    ),
}


@pytest.fixture(scope="module")
def files(data_dir):
    return pq.read_table(f"{data_dir}/bundle_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def bundles(files):
    return plain.group_files_by_bundle(
        {file["file_name"]: file["content"] for file in files}
    )


@pytest.fixture(scope="module")
def all_records(data_dir):
    return plain.query(data_dir, load_expected_sql(rendering.render_records))[
        "record"
    ].to_pylist()


def sound(bundles):
    """Return the decompressed data of each complete bundle whose checksum matches its control file."""
    decompressed = {
        base: try_decompress(files["data"])
        for base, files in bundles.items()
        if len(files) == 4
    }
    return {
        base: text
        for base, text in sorted(decompressed.items())
        if text is not None
        and bundles[base]["control"].split(b"|")[-1] == md5(text).encode()
    }


def parse_typed_rows(text, columns):
    header, *records = [plain.fields(record) for record in plain.records(text)] or [[]]
    for values in records:
        row = {name: dict(zip(header, values)).get(name) for name in columns}
        parsers = {
            name: COLUMN_PARSERS[name]
            for name in columns
            if name in COLUMN_PARSERS and row[name] is not None
        }
        if (
            len(values) == len(header)
            and row["exposure_id"]
            and all(re.fullmatch(parsers[n][0], row[n]) for n in parsers)
        ):
            yield tuple(
                parsers[name][1](row[name]) if name in parsers else row[name]
                for name in columns
            )


def test_failed_steps_leave_no_files_in_target(spark, sample_dir, tmp_path):
    commands.rehearse_step_failures(spark, sample_dir, str(tmp_path))
    assert list(plain.delivered(tmp_path / "outbox")) == ["feed_intra_day_sales"]
    assert len(list((tmp_path / "outbox").iterdir())) == 4


def test_publish_writes_only_complete_bundles(spark, data_dir, tmp_path, bundles):
    complete_bundles = {
        base: files for base, files in bundles.items() if len(files) == 4
    }
    for _ in range(2):
        assert deliveries.publish_bundles(
            spark, data_dir, str(tmp_path)
        ).count() == 4 * len(complete_bundles)
        actual = plain.read_files(tmp_path / "outbox")
        assert plain.group_files_by_bundle(actual) == complete_bundles and len(
            actual
        ) == 4 * len(complete_bundles)


def test_backfill_accounts_for_every_row_and_is_idempotent(spark, odd_dir, tmp_path):
    first_report = bulk_feeds.backfill_history(spark, odd_dir, str(tmp_path)).collect()
    quarantined = pq.read_table(tmp_path / "set_aside")
    source = pq.read_table(f"{odd_dir}/exposures.parquet")
    assert (
        sum(row.row_count for row in first_report) + quarantined.num_rows
        == source.num_rows
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "outbox").iterdir()
    }
    assert sorted(
        bulk_feeds.backfill_history(spark, odd_dir, str(tmp_path)).collect()
    ) == sorted(first_report)
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "outbox").iterdir()
    } == mtimes_before


def test_staged_scan_accounts_for_every_record(spark, data_dir, tmp_path):
    valid_count = staging_area.scan_staged_files(spark, data_dir, str(tmp_path)).count()
    staged_files = pq.read_table(f"{data_dir}/staged_files.parquet").to_pylist()
    data_files = [file for file in staged_files if file["file_name"].endswith(".csv")]
    records_per_file = [
        plain.split_unquoted(file["content"], "\n") for file in data_files
    ]
    reason_counts = Counter(
        pq.read_table(tmp_path / "quarantine")["reason"].to_pylist()
    )
    assert reason_counts.pop("torn", 0) == sum(
        tail != "" for *_, tail in records_per_file
    )
    assert valid_count + reason_counts.total() == sum(
        len(records) for *records, _ in records_per_file
    )
    folders_without_data = {file["folder"] for file in staged_files} - {
        file["folder"] for file in data_files
    }
    assert (
        set(pq.read_table(tmp_path / "folders_without_data")["folder"].to_pylist())
        == folders_without_data
    )


def test_store_delivery_is_idempotent(spark, data_dir, tmp_path):
    expected = plain.query(
        data_dir, load_expected_sql(bulk_feeds.export_units_in_order)
    ).drop_columns("checksum")
    for status in ("delivered", "kept"):
        report = bulk_feeds.export_units_to_store(
            spark, data_dir, str(tmp_path), account_id="42"
        ).toArrow()
        assert count_rows(report.select(expected.column_names)) == count_rows(expected)
        assert set(count_rows(report.select(["status", "verified"]))) == {
            (status, True)
        }
        assert all(
            (tmp_path / key).is_file() for key in report["object_key"].to_pylist()
        )
        assert not list((tmp_path / "store-42" / "work").iterdir())


def test_trial_feed_exports_all_records_for_sampled_ids(
    spark, data_dir, tmp_path, all_records
):
    [row] = bulk_feeds.export_trial_feed(spark, data_dir, str(tmp_path)).collect()
    exported = plain.split_unquoted(
        plain.delivered(tmp_path)["feed_trial"].decode(), "\n"
    )[1:-1]
    sampled_ids, all_ids = (
        {record.partition("|")[0] for record in records}
        for records in (exported, all_records)
    )
    assert_rows_equal(
        Counter(exported),
        Counter(
            record for record in all_records if record.partition("|")[0] in sampled_ids
        ),
    )
    assert tuple(row) == (
        len(all_ids),
        len(all_records),
        len(sampled_ids),
        len(exported),
        0,
    )
    assert abs(len(sampled_ids) - len(all_ids) / 20) <= 1 + 5 * math.sqrt(
        len(all_ids) / 20
    )


def test_distinct_count_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = plain.query(
        data_dir,
        "SELECT bit_count(grouping(dep, day_rk)), dep, day_rk, count(*), count(DISTINCT exposure_id),"
        " count(DISTINCT obligor_id) FROM exposures GROUP BY ROLLUP (dep, day_rk)",
    )
    estimates = {
        row[:4]: row[4:]
        for row in count_rows(
            audits.estimate_distinct_counts(spark, data_dir)
        ).elements()
    }
    assert len(estimates) == exact_counts.num_rows
    for row in count_rows(exact_counts):
        assert estimates[row[:4]] == pytest.approx(row[4:], rel=0.05, abs=3)


def test_split_points_approximate_quantiles(spark, data_dir):
    ids = pq.read_table(f"{data_dir}/exposures.parquet")["exposure_id"].to_numpy()
    split_points = sorted(audits.propose_split_points(spark, data_dir).collect())
    assert [split_no for split_no, _ in split_points] == list(range(1, 16))
    for split_no, boundary_id in split_points:
        assert boundary_id in ids
        assert (
            (ids < boundary_id).mean() - 0.005
            <= split_no / 16
            <= (ids <= boundary_id).mean() + 0.005
        )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir, tmp_path):
    forecast = audits.forecast_daily_volumes(spark, sample_dir).collect()
    train_filter = (
        "day_rk BETWEEN '20231010' AND '20231106' AND regexp_full_match(dep, '[a-z]+')"
    )
    mean_sql = (
        f"SELECT dep, count(*) / 28 FROM exposures WHERE {train_filter} GROUP BY dep"
    )
    means = dict(sorted(count_rows(plain.query(sample_dir, mean_sql))))
    counts = count_rows(plain.query(sample_dir, "SELECT dep, day_rk FROM exposures"))
    days = [f"202311{day:02d}" for day in range(7, 14)]
    assert sorted(row[:3] for row in forecast) == [
        (dep, day, counts[dep, day]) for dep in means for day in days
    ]
    total_abs_error = sum(abs(row.predicted_rows - row.actual_rows) for row in forecast)
    assert total_abs_error < 0.6 * sum(
        abs(means[row.dep] - row.actual_rows) for row in forecast
    )

    train_data = pq.read_table(f"{sample_dir}/exposures.parquet").filter(
        pc.field("day_rk") <= "20231106"
    )
    pq.write_table(train_data, tmp_path / "exposures.parquet")
    train_only_forecast = audits.forecast_daily_volumes(spark, str(tmp_path)).collect()
    assert {row[:2]: row.predicted_rows for row in train_only_forecast} == {
        row[:2]: row.predicted_rows for row in forecast
    }


def test_verify_deliveries_matches_reference(spark, data_dir, tmp_path, bundles):
    expected = Counter()
    for base, files in bundles.items():
        text = try_decompress(files.get("data"))
        data_stats = (None, None) if text is None else (text.count(b"\n"), md5(text))
        control_fields = [*files.get("control", b"").decode().split("\n"), ""][1].split(
            "|"
        )
        if len(files) < 4:
            status = "incomplete"
        elif (
            len(control_fields) != 7
            or control_fields[0] != f"{base}.txt.gz"
            or not control_fields[1].isdigit()
        ):
            status = "bad_control"
        elif text is None:
            status = "unreadable"
        elif int(control_fields[1]) != data_stats[0]:
            status = "count_mismatch"
        else:
            status = "ok" if control_fields[6] == data_stats[1] else "checksum_mismatch"
        expected[base, status, *data_stats] += 1
    assert_rows_equal(
        count_rows(deliveries.verify_deliveries(spark, data_dir, str(tmp_path))),
        expected,
    )
    rejected = pq.read_table(tmp_path / "rejected", columns=["base", "status"])
    assert count_rows(rejected) == Counter(
        row[:2] for row in expected if row[1] != "ok"
    )


def test_headers_and_ddl_check_match_reference(spark, data_dir, bundles):
    expected_verdicts = Counter()
    runs_by_header = defaultdict(list)
    for base, files in bundles.items():
        if not (text := try_decompress(files.get("data"))):
            continue
        header = text.decode().split("\n")[0].split("|")
        runs_by_header[base[:-21], "|".join(header)].append(base[-10:])
        if "ddl" in files:
            lines = ("\n" + files["ddl"].decode()).split("\n#")[0].split("\n")
            ddl_columns = [line.split("|")[0] for line in lines if line]
            verdict = (
                "same"
                if ddl_columns == header
                else "reordered" if set(ddl_columns) == set(header) else "different"
            )
            diffs = (
                sorted(set(left) - set(right))
                for left, right in [(header, ddl_columns), (ddl_columns, header)]
            )
            expected_verdicts[
                base, verdict, *(",".join(diff) if diff else None for diff in diffs)
            ] += 1
    assert_rows_equal(
        count_rows(deliveries.check_ddl_files(spark, data_dir)), expected_verdicts
    )
    expected_headers = Counter(
        (*key, len(runs), min(runs), max(runs), key[1].count("|") + 1)
        for key, runs in runs_by_header.items()
    )
    assert_rows_equal(
        count_rows(deliveries.list_headers(spark, data_dir)), expected_headers
    )


def test_load_positions_matches_reference(spark, data_dir, tmp_path, bundles):
    columns = [
        "exposure_id",
        "product",
        "currency",
        "amount",
        "note",
        "updated_ts",
        "day_rk",
    ]
    rows = (
        (base[:-21], base[-10:], *row)
        for base, text in sound(bundles).items()
        for row in parse_typed_rows(text, columns)
    )
    assert_rows_equal(
        count_rows(deliveries.load_positions(spark, data_dir, str(tmp_path))),
        Counter(rows),
    )
    assert list(tmp_path.rglob("day_rk=20230919"))


def test_merge_latest_positions_matches_reference(spark, data_dir, tmp_path, bundles):
    latest, first_run_by_key = {}, {}
    for base, text in sound(bundles).items():
        for exposure_id, amount in parse_typed_rows(text, ["exposure_id", "amount"]):
            key = (base[:-21], exposure_id)
            latest[key] = (
                *key,
                amount,
                first_run_by_key.setdefault(key, base[-10:]),
                base[-10:],
            )
    assert_rows_equal(
        count_rows(deliveries.merge_latest_positions(spark, data_dir, str(tmp_path))),
        Counter(latest.values()),
    )


def test_position_history_matches_reference(spark, data_dir, tmp_path, bundles):
    open_versions = defaultdict(dict)
    expected = Counter()
    for base, text in sound(bundles).items():
        (header, *records), stem, run_rk = (
            list(map(plain.fields, plain.records(text))) or [[]],
            base[:-21],
            base[-10:],
        )
        amounts = {}
        for row in (
            dict(zip(header, values))
            for values in records
            if len(values) == len(header)
        ):
            key, amount = (
                re.fullmatch(COLUMN_PARSERS[name][0], row.get(name) or "")
                for name in ("exposure_id", "amount")
            )
            if key:
                amounts[int(key[0])] = amount and Decimal(amount[0])
        for key, (valid_from, amount) in list(open_versions[stem].items()):
            if amounts.get(key, "gone") != amount:
                expected[
                    stem,
                    key,
                    valid_from,
                    run_rk,
                    amount,
                    "changed" if key in amounts else "closed",
                ] += 1
                del open_versions[stem][key]
        open_versions[stem] = {
            key: (run_rk, amount) for key, amount in amounts.items()
        } | open_versions[stem]
    for stem, versions in open_versions.items():
        expected.update(
            (stem, key, valid_from, None, amount, None)
            for key, (valid_from, amount) in versions.items()
        )
    assert_rows_equal(
        count_rows(deliveries.keep_position_history(spark, data_dir, str(tmp_path))),
        expected,
    )


def test_compare_second_runs_matches_reference(spark, data_dir, bundles):
    readable = sorted(
        (base, try_decompress(files.get("data")))
        for base, files in bundles.items()
        if try_decompress(files.get("data"))
    )
    expected = Counter()
    for (prev_base, prev_text), (base, text) in pairwise(readable):
        if prev_base[:-4] == base[:-4]:
            before = plain.records(prev_text)
            after = plain.records(text)
            added = Counter(after[1:]) - Counter(before[1:])
            removed = Counter(before[1:]) - Counter(after[1:])
            same_records = before[:1] == after[:1] and not added and not removed
            verdict = (
                "identical"
                if prev_text == text
                else "reordered" if same_records else "changed"
            )
            expected[
                base[:-21],
                base[-10:],
                prev_base[-10:],
                added.total(),
                removed.total(),
                verdict,
            ] += 1
    assert_rows_equal(
        count_rows(deliveries.compare_second_runs(spark, data_dir)), expected
    )


def test_legacy_repair_fixes_quote_escaping_and_is_idempotent(
    spark, data_dir, tmp_path, bundles
):
    legacy_texts = {
        base: text for base, text in sound(bundles).items() if b'\0"' in text
    }
    reports = [
        count_rows(deliveries.repair_legacy_bundles(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    ]
    reissued = plain.group_files_by_bundle(plain.read_files(tmp_path / "reissued"))
    expected = Counter()
    assert legacy_texts and reissued.keys() == legacy_texts.keys()
    for base, text in legacy_texts.items():
        repaired = text.replace(b'\0"', b'""')
        control = bundles[base]["control"].replace(
            md5(text).encode(), md5(repaired).encode()
        )
        actual = reissued[base] | {"data": try_decompress(reissued[base]["data"])}
        assert actual == bundles[base] | {"data": repaired, "control": control}
        expected[
            base,
            text.count(b'\0"'),
            repaired.count(b"\n"),
            len(repaired),
            md5(repaired),
        ] += 1
    assert reports == [expected, expected]


def test_stream_bundle_arrivals_matches_reference(
    spark, data_dir, tmp_path, files, bundles
):
    mtimes_by_bundle = plain.group_files_by_bundle(
        {file["file_name"]: file["modified_ts"] for file in files}
    )
    valid = sound(bundles)
    expected = Counter(
        (
            base,
            max(mtimes.values()),
            int((max(mtimes.values()) - min(mtimes.values())).total_seconds()),
            base in valid,
        )
        for base, mtimes in mtimes_by_bundle.items()
        if len(mtimes) == 4
    )
    assert_rows_equal(
        count_rows(streams.stream_bundle_arrivals(spark, data_dir, str(tmp_path))),
        expected,
    )
