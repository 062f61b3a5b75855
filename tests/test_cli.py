"""The command line runs both jobs and reports failures through its exit status."""

from __future__ import annotations

import tempfile

from cleanstar import __main__ as cli


def test_cli_leaves_a_running_session_alone(spark, sf001):
    cli.main(["--data", sf001, "--target", tempfile.mkdtemp(prefix="run-cli-")])
    assert spark.range(3).count() == 3


def test_cli_exit_status_reports_failures(spark, capsys):
    empty = tempfile.mkdtemp(prefix="run-cli-empty-")
    assert cli.main(["--data", empty, "--target", tempfile.mkdtemp(prefix="run-cli-")]) == 1
    out = capsys.readouterr().out
    assert "reprogramacion\tfailed" in out and "compras\tfailed" in out
