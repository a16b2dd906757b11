"""The command-line runner over the smallest tables."""

from vigil.__main__ import main
from vigil.operators.history import read_metrics_history, read_results_history
from vigil.workspace import new_workspace


def test_cli_runs_the_suite(spark, sf0001, capsys):
    root = new_workspace(spark, "cli")
    code = main(["--tables", sf0001, "--storage", root, "--as-of", "2024-03-15",
                 "--run-timestamp", "2024-03-15T06:00:00"])
    assert code == 0
    out = capsys.readouterr()
    assert "results:" in out.out
    assert "orders_recent_check_03" in out.err
    assert read_results_history(spark, f"{root}/results").count() > 0
    assert read_metrics_history(spark, f"{root}/metrics").count() > 0


def test_cli_strict_stops_on_invalid_spec_rows(spark, sf0001):
    root = new_workspace(spark, "cli")
    assert main(["--tables", sf0001, "--storage", root, "--as-of", "2024-03-15", "--strict"]) == 2
