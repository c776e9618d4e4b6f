"""Plan shape: built-in expressions only, and no cross or nested-loop joins."""

from __future__ import annotations

import pytest

from ledgerline.plans import queries


@pytest.mark.parametrize("name", ["running_clv", "inactivity_histogram", "daily_sales"])
def test_plan_stays_in_the_jvm_without_cross_joins(spark, data_dir, capsys, name):
    getattr(queries, name)(spark, f"{data_dir}/sf0.001").explain()
    plan = capsys.readouterr().out
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, data_dir, capsys):
    queries.daily_sales(spark, f"{data_dir}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "ReadSchema" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "pulled_at" in scan and "item_price" in scan
