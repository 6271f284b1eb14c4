import shutil
from pathlib import Path

import pytest
from matinee.plans.inputs import train_matrix
from matinee.stages.dashboard import publish_dashboard


def test_audit_of_empty_workspace_exits_nonzero_without_raising(workspace, shell):
    assert shell("audit", "--output", workspace.path) == 1
    assert not Path(workspace.path).exists()


def test_dashboard_treats_malformed_metrics_as_empty(spark, odd_dir, workspace):
    train_matrix(spark, odd_dir, workspace.path)
    with workspace.output("metrics").publish() as version:
        # Synthetic JSON document, deliberately truncated.
        spark.sql("""SELECT '{"SVD": {"rmse"'""").write.text(version.location())
    assert not publish_dashboard(workspace).first().has_item_cf
    assert workspace.output("dashboard").read(
        "metrics map<string, string>", "json"
    ).collect() == [({},)]


def test_cli_lists_and_runs_jobs(odd_dir, workspace, shell, capsys):
    assert shell("list") == 0
    assert "popular_movies" in capsys.readouterr().out
    assert (
        shell("job", "popular_movies", "--tables", odd_dir, "--output", workspace.path)
        == 0
    )
    assert workspace.output("results/popular_movies").read("rank int").count() == 10
