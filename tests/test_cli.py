"""The command line runs a query and the full refresh."""

from __future__ import annotations

from carelake.__main__ import main
from carelake.sources.datasets import AUDIT_TABLE
from carelake.sources.storage import Warehouse


def test_query_and_refresh_commands(spark, small, scratch, capsys):
    main(["query", "treatment_analysis", small, "--show", "2"])
    assert "treatment_type" in capsys.readouterr().out
    main(["refresh", small, scratch, "--run-id", "cli-test"])
    history = Warehouse(spark, scratch).read("monitoring", AUDIT_TABLE)
    assert history.where("run_id = 'cli-test'").count() == 5
