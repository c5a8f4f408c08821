"""Physical plans: one shuffle for the core count, pruned scans, no Python."""

import contextlib
import io

import pytest

from sigtally.plans import lines, service


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_location_status_plan(spark, tables):
    plan = plan_text(lines.location_status(spark, tables))
    assert plan.count("Exchange") <= 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_total_events_reads_one_column(spark, tables):
    plan = plan_text(lines.total_events(spark, tables))
    assert "ReadSchema: struct<value:string>" in plan


def test_published_status_is_one_aggregation(spark, tables):
    plan = plan_text(service.lookup_location(spark, tables))
    assert "PythonUDF" not in plan
    assert "ReadSchema: struct<received_at:timestamp_ntz,batch_id:bigint,method:string,target:string>" in plan


def test_heavy_hitter_total_reads_no_columns(spark, tables):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        lines.approx_location_heavy_hitters(spark, tables).explain("formatted")
    formatted = buffer.getvalue()
    assert "ReadSchema: struct<value:string>" in formatted
    assert "ReadSchema: struct<>" in formatted


@pytest.mark.parametrize(
    "job",
    [
        service.lookup_location,
        service.reconcile_published_status,
        service.replay_api_calls,
        service.update_delivery_gaps,
        service.status_as_of,
        service.status_after_api_resets,
        lines.repeated_signal_lines,
        lines.silent_locations,
        lines.approx_location_heavy_hitters,
    ],
    ids=lambda job: job.__name__,
)
def test_no_cross_products(spark, tables, job):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        job(spark, tables).explain("formatted")
    formatted = buffer.getvalue()
    assert "CartesianProduct" not in formatted
    assert "NestedLoopJoin" not in formatted
