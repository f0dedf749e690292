"""Tests for the CLI and the Spark session's shared storage directory."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from recurra import catalog, cli, session
from tests.helpers import customer, make_invoice, collect_rows, make_subscription


@pytest.fixture
def folder(spark, exports):
    failed_invoice = make_invoice("i", "s", "2025-06-01", "Failed")
    return exports(
        customers=[customer("a")],
        subscriptions=[make_subscription("s", "a")],
        invoices=[failed_invoice],
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    help_text = capsys.readouterr().out
    assert all(name in help_text for name in catalog.ENTRY_POINTS)


def test_query_result_is_printed(folder, capsys):
    cli.main(["arr_snapshot", folder])

    assert "2388.00" in capsys.readouterr().out


def test_save_csv_uses_as_of_date_and_never_overwrites(folder, output):
    command = ["failed_payments", folder, "--as-of", "2025-06-30", "--save-csv", output]

    cli.main(command)
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)

    assert [file.read_text() for file in Path(output).glob("*.csv")] == [
        "customer_id\na\n"
    ]


def test_as_of_date_defaults_to_today():
    assert (
        cli.build_parser().parse_args(["at_risk_accounts", "exports"]).as_of
        == date.today()
    )


def test_cli_accepts_job_specific_options(spark, folder, output):
    cli.main(
        [
            "slice_tables",
            folder,
            "--output-dir",
            output,
            "--customer-filter",
            "customer_id = 'a'",
        ]
    )

    assert collect_rows(
        spark.read.parquet(f"{output}/slice/invoices"), "invoice_id"
    ) == [("i",)]


def make_stub_session(master: str, checkpoint_dir: str | None):
    stub = mock.Mock()
    stub.conf.get.return_value = checkpoint_dir
    stub.sparkContext.master = master
    stub.sparkContext.getCheckpointDir.return_value = None
    return stub


def test_output_dir_defaults_to_configured_checkpoint_dir():
    assert session.resolve_output_dir(
        make_stub_session("yarn", "hdfs:///shared"), None, "job"
    ).startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_stub_session(master, None))


def test_local_mode_falls_back_to_temp_dir():
    local_session = make_stub_session("local[4]", None)

    shared_dir = session.get_shared_dir(local_session)

    local_session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
