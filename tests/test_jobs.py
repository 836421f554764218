"""End-to-end tests for every job on the standard tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridetally.jobs import JOBS
from ridetally.operators.messages import load_readings
from ridetally.sql import has_statement
from tests.builders import setting
from tests.comparison import assert_matches_sql
from tests.physical_plans import gathers_whole_rows, explain_plan, written_plans

# Cross joins, broadcasts forced regardless of table size, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastExchange", "BatchEvalPython")


@pytest.mark.parametrize("name", list(filter(has_statement, JOBS)))
def test_result_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", JOBS)
def test_plans_are_scalable_and_edge_case_results_match_reference_sql(
    spark, awkward_dir, name
):
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), written_plans() as plans:
        result_df = JOBS[name](spark, awkward_dir)
        plans.append(explain_plan(result_df))
        if has_statement(name):
            assert_matches_sql(result_df, name, awkward_dir)
    assert [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ] == []
    assert list(filter(gathers_whole_rows, plans)) == []


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_single_partition_check_flags_readings_but_not_aggregates(spark, sample_dir):
    readings_df = load_readings(spark, sample_dir)
    global_count = F.count("*").over(Window.partitionBy())
    assert gathers_whole_rows(explain_plan(readings_df.select(global_count)))
    assert not gathers_whole_rows(
        explain_plan(readings_df.groupBy("network_id").count().select(global_count))
    )
