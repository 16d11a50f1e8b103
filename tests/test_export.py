"""Tests for configured feed exports, covering bundle contents, restarts and validation errors."""

import gzip
import json
import os
from datetime import timedelta
from fnmatch import fnmatch
from io import StringIO
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedwright import (
    BundleError,
    DeliveryError,
    ExportSteps,
    FeedSpec,
    QueryError,
    SpecError,
    export_feeds,
    read_bundle,
    read_config,
    read_folder,
    read_volumes,
    reconcile_folders,
)
from feedwright.cli import main
from feedwright.jobs.warehouse import VARIABLES, register_source_tables
from feedwright.plans.config import check_config_tables, config_from_tables
from feedwright.sources.catalog import register_table, run_query
from feedwright.sources.tables import read_table
from tests import plain
from tests.plain import RUN_TIME

BASE = "feed_sales_back_feed_2311140443"
HEADER = b"id|name|amount|updated_ts|dep|day_rk\n"
SALES_RECORDS = (
    b"1|Ada|120.50|2023-11-10 09:15:00|sales|20231110\n"
    b"2||0.00|2023-11-10 10:00:00|sales|20231110\n"
    b'3|"A|B Ltd"|-7.25||sales|20231110\n'
)
SALES_BUNDLE = {
    f"{BASE}.txt.gz": HEADER + SALES_RECORDS,
    f"ctl_{BASE}.txt": (
        f"{plain.CONTROL_HEADER}\n"
        f"{BASE}.txt.gz|4|2311140443|2023-11-14 04:43:00|2023-11-14|2023-11-14|e89c2677a62ae29fb811fee11045cb46"
    ).encode(),
    f"ddl_{BASE}.txt": b"id|bigint\nname|string\namount|decimal(12,2)\nupdated_ts|timestamp\ndep|string\nday_rk|string",
    f"{BASE}.ok": b"",
}


@pytest.fixture(scope="session", autouse=True)
def accounts(spark):
    spark.sql("CREATE DATABASE shop")
    spark.sql(
        "CREATE TABLE shop.accounts_test (id BIGINT, name VARCHAR(20), amount DECIMAL(12, 2), updated_ts TIMESTAMP,"
        " dep STRING, day_rk STRING) USING parquet PARTITIONED BY (day_rk)"
    )
    spark.sql("""INSERT INTO shop.accounts_test VALUES
        (3, 'A|B Ltd', -7.25, NULL, 'sales', '20231110'),
        (1, 'Ada', 120.50, TIMESTAMP '2023-11-10 09:15:00.123Z', 'sales', '20231110'),
        (2, NULL, 0, TIMESTAMP '2023-11-10 10:00:00Z', 'sales', '20231110'),
        (4, 'Bo', 5, TIMESTAMP '2023-11-11 08:00:00Z', 'analytics', '20231111')""")


@pytest.fixture
def config(tmp_path):
    return {
        "tmp_location": f"{tmp_path}/{{account}}/temp",
        "feed_location": f"{tmp_path}/final/",
        "feed_table_db": "shop",
        "table_name": "accounts{ENV}",
        "delimiter": "|",
        "order_by": "id",
        "sqls": {
            "sql1": {
                "feed_sales": "SELECT * FROM shop.accounts_test WHERE day_rk = '20231110' AND dep = 'sales'"
            },
            "sql2": {"feed_ds": "SELECT * FROM shop.accounts_test WHERE dep = 'ds'"},
        },
    }


@pytest.fixture
def feed(config):
    return lambda **overrides: FeedSpec.from_mapping(
        "daily", config | overrides, {"account": "42", "ENV": "_test"}
    )


def read_decompressed_files(folder):
    return {
        name: plain.try_decompress(content) or content
        for name, content in plain.read_files(folder).items()
    }


def statuses(manifest_df):
    return dict(manifest_df.select("stem", "status").collect())


def fail_before(pattern):
    def raise_on_match(file_name):
        if fnmatch(file_name, pattern):
            raise DeliveryError("stopped")

    return raise_on_match


def test_bundle_files_match_expected_bytes(spark, feed, tmp_path):
    assert statuses(export_feeds(spark, [feed()], RUN_TIME)) == {
        "feed_sales": "delivered",
        "feed_ds": "empty",
    }
    assert read_decompressed_files(tmp_path / "final") == SALES_BUNDLE
    part_files = sorted((tmp_path / "42/temp/sql1/feed_sales_20231114").glob("part-*"))
    assert (
        b"".join(gzip.decompress(path.read_bytes()) for path in part_files)
        == SALES_RECORDS
    )


def test_empty_slice_exports_header_only_when_allowed(spark, feed, tmp_path):
    [row] = export_feeds(
        spark, [feed(allow_empty=True)], RUN_TIME, "daily", "sql2"
    ).collect()
    assert (row.data_total_records, row.row_count, row.checksum) == (
        1,
        0,
        "240541faccdf9ca35a5adbb462ad6fa8",
    )
    assert plain.delivered(tmp_path) == {"feed_ds": HEADER}


def test_feed_without_sql_exports_full_table(spark, feed, tmp_path):
    [row] = export_feeds(spark, [feed(sqls=None)], RUN_TIME).collect()
    assert (row.slice_id, row.stem, row.row_count) == ("FEED_TBL", "accounts_test", 4)
    assert (tmp_path / "42/temp/accounts_test_20231114").is_dir()


@pytest.mark.parametrize(
    ("ddl_from", "ddl"),
    [
        ("result", "id;bigint\nnet.amount;decimal(12,2)"),
        (
            "table",
            "id;bigint\nname;varchar(20)\namount;decimal(12,2)\nupdated_ts;timestamp\ndep;string\nday_rk;string",
        ),
    ],
)
def test_ddl_source(spark, feed, tmp_path, ddl_from, ddl):
    sqls = {
        "sql1": {"feed.v2": "SELECT id, amount AS `net.amount` FROM shop.accounts_test"}
    }
    export_feeds(spark, [feed(sqls=sqls, ddl_from=ddl_from, delimiter=";")], RUN_TIME)
    assert (tmp_path / "final/ddl_feed.v2_back_feed_2311140443.txt").read_text() == ddl
    assert plain.delivered(tmp_path)["feed.v2"].startswith(b"id;net.amount\n1;120.50\n")


def test_read_bundle_uses_column_types_from_table_ddl(spark, feed, tmp_path):
    sqls = {
        "a": {
            "feed_sales": "SELECT amount, name FROM shop.accounts_test",
            "other": "SELECT 1 AS one",
        }
    }
    export_feeds(spark, [feed(sqls=sqls, ddl_from="table", order_by=None)], RUN_TIME)
    assert read_bundle(spark, tmp_path / "final", BASE).dtypes == [
        ("amount", "decimal(12,2)"),
        ("name", "string"),
    ]
    with pytest.raises(BundleError, match="does not describe"):
        read_bundle(spark, tmp_path / "final", "other_back_feed_2311140443")


def test_single_column_feed_round_trips_with_time_zone(spark, feed, tmp_path):
    sqls = {
        "sql1": {
            "times": "SELECT updated_ts FROM shop.accounts_test WHERE dep = 'sales' ORDER BY id"
        }
    }
    for dialect, null_record in {"standard": b'""\n', "legacy": b""}.items():
        options = dict(
            dialect=dialect,
            time_zone="Asia/Tokyo",
            order_by=None,
            feed_location=str(tmp_path / dialect),
        )
        spec = feed(sqls=sqls, **options)
        export_feeds(spark, [spec], RUN_TIME)
        [text] = plain.delivered(tmp_path / dialect).values()
        assert (
            text
            == b"updated_ts\n2023-11-10 18:15:00\n2023-11-10 19:00:00\n" + null_record
        )
        times_df = read_bundle(
            spark, spec.feed_location, "times_back_feed_2311140443", spec.text_dialect
        )
        assert (
            times_df.filter("updated_ts = TIMESTAMP '2023-11-10 10:00:00Z'").count()
            == 1
        )


@pytest.mark.parametrize("files_written", range(4))
def test_interrupted_export_leaves_no_marker_and_completes_on_restart(
    spark, feed, tmp_path, files_written
):
    file_names = list(SALES_BUNDLE)
    with pytest.raises(DeliveryError, match="feed_sales: failed, stopped"):
        export_feeds(
            spark,
            [feed()],
            RUN_TIME,
            before_file=fail_before(file_names[files_written]),
        )
    assert set(read_decompressed_files(tmp_path / "final")) == set(
        file_names[:files_written]
    )
    export_feeds(spark, [feed()], RUN_TIME)
    assert read_decompressed_files(tmp_path / "final") == SALES_BUNDLE


@pytest.mark.parametrize("files_written", [1, 3])
def test_task_retry_after_worker_crash_is_idempotent(
    spark, feed, tmp_path, files_written
):
    crash_flag = tmp_path / "died"
    crash_file_name = list(SALES_BUNDLE)[files_written]

    def crash_once(file_name):
        if file_name == crash_file_name and not crash_flag.exists():
            crash_flag.touch()
            os._exit(1)

    export_feeds(spark, [feed()], RUN_TIME, before_file=crash_once)
    assert (
        crash_flag.exists()
        and read_decompressed_files(tmp_path / "final") == SALES_BUNDLE
    )


def test_bundle_with_marker_is_not_restaged_or_rewritten(spark, feed, tmp_path):
    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    export_feeds(spark, [feed()], RUN_TIME, "daily", "sql1")
    mtimes_before = get_mtimes()
    [row] = export_feeds(spark, [feed()], RUN_TIME, "daily", "sql1").collect()
    assert (row.status, row.row_count) == ("kept", 3) and get_mtimes() == mtimes_before
    export_feeds(spark, [feed()], RUN_TIME + timedelta(minutes=1), "daily", "sql1")
    assert (
        list(read_decompressed_files(tmp_path / "final").values()).count(
            HEADER + SALES_RECORDS
        )
        == 2
    )


def test_failed_run_reports_all_failures(spark, feed, tmp_path):
    bad_queries = {f"broken_{i}": "SELECT no_such_column" for i in range(25)}
    with pytest.raises(DeliveryError) as excinfo:
        export_feeds(
            spark,
            [feed(sqls={"a": bad_queries | {"sound": "SELECT 1 AS id"}})],
            RUN_TIME,
        )
    assert excinfo.value.failure_count == 25 and all(
        f"{stem}: bad_query" in str(excinfo.value) for stem in bad_queries
    )
    assert statuses(excinfo.value.manifest) == dict.fromkeys(
        bad_queries, "bad_query"
    ) | {"sound": "delivered"}


def test_sidecar_files_are_identified_by_name_and_read_in_full(spark, feed, tmp_path):
    export_feeds(spark, [feed()], RUN_TIME)
    control_path = tmp_path / "final" / f"ctl_{BASE}.txt"
    control_path.write_bytes(control_path.read_bytes() + b"\n" + b" " * (17 << 20))
    (tmp_path / "final" / "notes.txt").write_text("no part of a bundle")
    loaded_df = read_folder(spark, tmp_path / "final").filter("content IS NOT NULL")
    sizes = {
        path.name: path.stat().st_size
        for path in (control_path, control_path.with_name(f"ddl_{BASE}.txt"))
    }
    assert dict(loaded_df.selectExpr("file_name", "length(content)").collect()) == sizes
    assert main(["verify", "--folder", str(tmp_path / "final")], spark) == 0


def test_tampered_bundle_fails_reexport_and_read(spark, feed, tmp_path):
    export_feeds(spark, [feed()], RUN_TIME)
    # Deliberately corrupt one amount so the checksum no longer matches.
    (tmp_path / "final" / f"{BASE}.txt.gz").write_bytes(
        gzip.compress(HEADER + SALES_RECORDS.replace(b"120", b"920"))
    )
    assert (
        statuses(export_feeds(spark, [feed()], RUN_TIME, strict=False))["feed_sales"]
        == "failed"
    )
    with pytest.raises(BundleError, match="the control file says"):
        read_bundle(spark, tmp_path / "final", BASE)
    with pytest.raises(BundleError, match="has no data"):
        read_bundle(spark, tmp_path / "final", "feed_ds_back_feed_2311140443")


@pytest.mark.parametrize(
    "selection",
    [("nightly", None), ("daily", "sql9"), ("daily", "FEED_TBL"), (None, "sql1")],
)
def test_unknown_feed_or_slice_raises_spec_error(spark, feed, tmp_path, selection):
    with pytest.raises(SpecError):
        export_feeds(spark, [feed()], RUN_TIME, *selection)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "change",
    [{"dialect": "excel"}, {"sep": ","}, {"sqls": {"a": "x"}}, {"volume_bytes": "1g"}],
)
def test_invalid_config_raises_spec_error(feed, change):
    with pytest.raises(SpecError):
        feed(**change)


@pytest.mark.parametrize(
    "change",
    [
        {"sqls": {"..": {"a": "SELECT 1"}}},
        {"sqls": {"a": {"../b": "SELECT 1"}}},
        {"feed_location": "out/../.."},
        {"table_name": "{unset}"},
        {"delimiter": '"'},
    ],
)
def test_invalid_settings_are_rejected_before_any_write(spark, feed, tmp_path, change):
    assert set(
        statuses(export_feeds(spark, [feed(**change)], RUN_TIME, strict=False)).values()
    ) == {"bad_spec"}
    assert not list(tmp_path.iterdir())


def test_feeds_with_conflicting_paths_are_rejected(spark, config, feed, tmp_path):
    other_spec = FeedSpec.from_mapping(
        "twin", config | {"feed_location": str(tmp_path / "other")}, {"account": "42"}
    )
    assert {
        row.status
        for row in export_feeds(
            spark, [feed(), other_spec], RUN_TIME, strict=False
        ).collect()
    } == {"bad_spec"}


@pytest.mark.parametrize(
    "value",
    ["x' OR '1'='1", "back\\", "\\' OR true --", ":dep", "${spark.master}", "a\nb"],
)
def test_query_parameters_are_bound_as_literals(spark, value):
    assert run_query(spark, "SELECT :dep", {"dep": value}).collect() == [(value,)]


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM shop.accounts_test WHERE dep = :unbound",
        "DROP TABLE shop.accounts_test",
        "WITH a AS (SELECT * FROM shop.accounts_test) INSERT INTO shop.accounts_test SELECT * FROM a",
    ],
)
def test_run_query_rejects_unbound_parameters_and_write_statements(spark, sql):
    with pytest.raises(QueryError):
        run_query(spark, sql)
    assert spark.table("shop.accounts_test").count() == 4


@pytest.mark.parametrize("ending", ["", ";", " ; -- done\n", " -- done; really"])
def test_run_query_accepts_trailing_semicolon_or_comment(spark, ending):
    assert run_query(spark, "SELECT '; -- x'" + ending).collect() == [("; -- x",)]


def test_register_table_does_not_overwrite_existing_catalog_table(spark, tmp_path):
    with pytest.raises(SpecError):
        register_table(spark, str(tmp_path), "shop", "accounts_test")
    assert spark.table("shop.accounts_test").count() == 4


def test_register_table_accepts_existing_table_at_same_location(spark, tmp_path):
    folder = tmp_path / "with space"
    spark.range(3).write.option("path", str(folder / "ids.parquet")).saveAsTable(
        "shop.ids"
    )
    register_table(spark, str(folder), "shop", "ids")
    assert spark.table("shop.ids").count() == 3


def test_package_requires_extract_from_same_run(spark, feed, tmp_path):
    ExportSteps(
        spark, feed(), tmp_path / "work", RUN_TIME - timedelta(hours=1), "sql1"
    ).extract()
    with pytest.raises(DeliveryError, match="no_input, it has not been extracted"):
        ExportSteps(spark, feed(), tmp_path / "work", RUN_TIME, "sql1").package()


def test_volumes_contain_each_row_once_after_restart_with_nondeterministic_order(
    spark, feed, tmp_path
):
    spec = feed(
        sqls={"a": {"ids": "SELECT id FROM range(1000) ORDER BY uuid()"}},
        order_by=None,
        volume_bytes=800,
    )
    with pytest.raises(DeliveryError):
        export_feeds(
            spark, [spec], RUN_TIME, before_file=fail_before("ids_v0002of*.ok")
        )
    with pytest.raises(BundleError, match="ids_v0002of.* has no marker"):
        read_volumes(spark, tmp_path / "final", "ids", RUN_TIME)
    status_by_stem = statuses(export_feeds(spark, [spec], RUN_TIME))
    first, second, *rest = (status_by_stem[stem] for stem in sorted(status_by_stem))
    assert (first, second, set(rest)) == ("kept", "delivered", {"kept"})
    ids = [
        int(record)
        for text in plain.delivered(tmp_path).values()
        for record in plain.records(text)[1:]
    ]
    assert sorted(ids) == list(range(1000))
    assert (
        sorted(read_volumes(spark, tmp_path / "final", "ids", RUN_TIME).collect())
        == spark.range(1000).collect()
    )

    export_feeds(spark, [spec], RUN_TIME + timedelta(hours=1))
    with pytest.raises(DeliveryError, match="their parts are gone"):
        export_feeds(spark, [spec], RUN_TIME)


def test_config_table_validation_matches_runtime_validation(spark, data_dir):
    tables = read_table(spark, data_dir, "feed_specs"), read_table(
        spark, data_dir, "feed_slices"
    )
    check_results = {
        row[:3]: row[3:5]
        for row in check_config_tables(*tables, VARIABLES, RUN_TIME).collect()
    }
    for spec in config_from_tables(*tables, VARIABLES):
        for feed_slice in spec.slices():
            error = spec.problem(feed_slice)
            folder = None if error else spec.staging_folder(feed_slice, RUN_TIME)
            assert check_results.pop(
                (spec.name, feed_slice.slice_id, feed_slice.stem)
            ) == (error, folder)
    assert not check_results


def test_cli_steps_deliver_same_bundle_as_export(spark, config, tmp_path, capsys):
    (tmp_path / "feeds.json").write_text(json.dumps({"daily": config}))
    options = [
        "--config",
        str(tmp_path / "feeds.json"),
        "--feed",
        "daily",
        "--work",
        str(tmp_path / "work"),
    ]
    options += ["--var", "account=42", "--run-time", "2023-11-14T04:43"]
    assert [
        main([step, *options], spark) for step in ("extract", "package", "publish")
    ] == [0, 0, 0]
    assert read_decompressed_files(tmp_path / "final") == SALES_BUNDLE
    assert (
        tmp_path / "work/daily/sql1/feed_sales/headers_daily.txt"
    ).read_bytes() == HEADER
    assert main(["extract", *options, "--slice", "sql9"], spark) == 1

    verify_args = ["verify", "--folder", str(tmp_path / "final")]
    assert main(verify_args, spark) == 0
    (tmp_path / "final" / f"{BASE}.txt.gz").write_bytes(gzip.compress(HEADER))
    capsys.readouterr()
    assert (
        main(verify_args, spark) == 1
        and json.loads(capsys.readouterr().out)["status"] == "count_mismatch"
    )


@pytest.fixture
def command(spark, config, tmp_path):
    """Provide a function that runs a CLI command on the feed and returns its exit code and slice statuses."""
    (tmp_path / "feeds.json").write_text(json.dumps({"daily": config}))

    def run_command(name, *options):
        common_args = [
            "--config",
            str(tmp_path / "feeds.json"),
            "--feed",
            "daily",
            "--var",
            "account=42",
        ]
        out = StringIO()
        exit_code = main(
            [name, *common_args, "--run-time", "2023-11-14T04:43", *map(str, options)],
            spark,
            out,
        )
        return exit_code, {
            row["stem"]: row["status"]
            for row in map(json.loads, out.getvalue().splitlines())
        }

    return run_command


def test_fail_on_empty_fails_run_after_delivering_other_slices(command, tmp_path):
    assert command("export", "--fail-on-empty") == (
        1,
        {"feed_sales": "delivered", "feed_ds": "empty"},
    )
    assert read_decompressed_files(tmp_path / "final") == SALES_BUNDLE


def test_publish_fails_for_unpackaged_or_incomplete_slice(command, tmp_path):
    work_args = ("--work", tmp_path / "work")
    assert command("extract", *work_args, "--slice", "sql1") == (
        0,
        {"feed_sales": "staged"},
    )
    assert command("publish", *work_args) == (
        1,
        {"feed_sales": "no_input", "feed_ds": "no_input"},
    )
    assert command("package", *work_args) == (
        1,
        {"feed_sales": "delivered", "feed_ds": "no_input"},
    )
    (tmp_path / f"work/daily/sql1/feed_sales/ddl_{BASE}.txt").unlink()
    assert command("publish", *work_args, "--slice", "sql1") == (
        1,
        {"feed_sales": "incomplete"},
    )
    assert not (tmp_path / "final").exists()


def test_cli_builds_spark_session_with_conf_options(spark, tmp_path, monkeypatch):
    confs = []
    verify_args = [
        "verify",
        "--folder",
        str(tmp_path),
        "--conf",
        "spark.sql.catalogImplementation=hive",
    ]
    monkeypatch.setattr(
        "feedwright.cli.build_session", lambda settings: confs.append(settings) or spark
    )
    assert main(verify_args) == 0 and confs == [
        {"spark.sql.catalogImplementation": "hive"}
    ]
    assert main(verify_args, spark) == 1


def test_work_files_are_expirable_only_if_target_has_complete_matching_bundle(
    spark, tmp_path
):
    stems = ("delivered", "differs", "pending", "incomplete")
    for folder in (tmp_path / "work" / "daily", tmp_path / "final"):
        folder.mkdir(parents=True)
        for stem, name in product(stems, SALES_BUNDLE):
            (folder / name.replace("feed_sales", stem)).write_bytes(SALES_BUNDLE[name])
    (tmp_path / "work/stray_notes.txt").touch()
    (tmp_path / "work/daily/incomplete_back_feed_2311140443.ok").unlink()
    (tmp_path / "final/pending_back_feed_2311140443.ok").unlink()
    (tmp_path / "final/differs_back_feed_2311140443.txt.gz").write_bytes(
        SALES_RECORDS + HEADER
    )
    files_before = plain.read_files(tmp_path / "work" / "daily"), plain.read_files(
        tmp_path / "final"
    )
    report = reconcile_folders(
        spark, tmp_path / "work", tmp_path / "final", str(tmp_path / "report")
    ).collect()
    assert len(report) == 16 and all(
        f"{row.status}_" in row.file_name for row in report
    )
    expirable = pq.read_table(tmp_path / "report" / "expirable")[
        "file_name"
    ].to_pylist()
    assert sorted(expirable) == sorted(
        "daily/" + name.replace("feed_sales", "delivered") for name in SALES_BUNDLE
    )
    assert (
        plain.read_files(tmp_path / "work" / "daily"),
        plain.read_files(tmp_path / "final"),
    ) == files_before


def test_example_config_exports_all_slices(spark, sample_dir, tmp_path):
    pytest.importorskip("yaml")
    config_path = str(Path(__file__).parents[1] / "examples" / "feeds.yaml")
    register_source_tables(spark, sample_dir, "exposures", "obligors")
    assert (
        main(
            [
                "export",
                "--config",
                config_path,
                "--var",
                f"store={tmp_path}",
                "--param",
                "day=20231107",
            ],
            spark,
        )
        == 0
    )
    stems = [
        feed_slice.stem
        for spec in read_config(config_path, {"store": "s"})
        for feed_slice in spec.slices()
    ]
    assert sorted(plain.delivered(tmp_path)) == sorted(stems)
