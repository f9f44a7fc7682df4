"""Tests for running corpus jobs from the command line."""

from sidelined import cli
from sidelined.llm.__main__ import JOBS
from tests.support import read_rows


def test_job_writes_output(spark, data_dir, sample_docs, tmp_path):
    args = [
        "document_fingerprints",
        "--data-dir",
        data_dir,
        "--output-dir",
        str(tmp_path),
        "--show",
        "0",
    ]
    cli.run_job(spark, cli.parse_arguments(args, {job.__name__: job for job in JOBS}))
    output_rows = read_rows(tmp_path, "document_fingerprints")
    assert len(output_rows) == len(sample_docs) and all(
        row["fingerprint"] for row in output_rows
    )
