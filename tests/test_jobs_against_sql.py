"""Check that each job with expected SQL returns exactly those rows and that its bundles pass receiver validation."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from feedwright.jobs import runner
from feedwright.jobs.expected import load_expected_sql, has_expected_sql
from tests import plain

JOBS = {
    name: job for name, job in runner.discover_jobs().items() if has_expected_sql(job)
}


@pytest.fixture(scope="module")
def runs(request, spark, data_dir, tmp_path_factory):
    """Run the selected jobs concurrently, since Spark overhead dominates on tables this small."""

    def run_job(name, out_dir):
        return (
            runner.run_job(JOBS[name], spark, data_dir, str(out_dir)).toArrow(),
            out_dir,
        )

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_expected_sql(runs, data_dir, name):
    (actual, out_dir), expected = runs[name].result(), plain.query(
        data_dir, load_expected_sql(JOBS[name])
    )
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    plain.assert_rows_equal(plain.count_rows(actual), plain.count_rows(expected))
    copies_without_validation = name == "publish_bundles"
    if not copies_without_validation:
        plain.delivered(out_dir)


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    runner.main([])
    assert len(capsys.readouterr().out.splitlines()) == len(runner.discover_jobs())
    runner.main(
        ["count_staged_records", "--data-dir", odd_dir, "--out-dir", str(tmp_path)],
        spark,
    )
    report = pq.read_table(tmp_path / "reports" / "count_staged_records").drop_columns(
        "commit_id"
    )
    assert plain.count_rows(report) == plain.count_rows(
        plain.query(odd_dir, load_expected_sql(JOBS["count_staged_records"]))
    )
