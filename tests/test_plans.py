"""Check scans, shuffles and column pruning in the physical plans of the most expensive jobs."""

import pytest

from ridetally.jobs import JOBS
from ridetally.operators.series import find_constant_runs
from ridetally.plans.reports.definitions import REPORTS
from ridetally.plans.reports.scan import scan_lines
from ridetally.sources.tables import read_table
from tests.physical_plans import get_scanned_columns, explain_plan, written_plans

READING_COLUMNS = {"reading_id", "station_id", "ts", "cnt"}


@pytest.mark.parametrize(
    "reports, shuffles", [*(([report], 1) for report in REPORTS), (REPORTS, 2)]
)
def test_reports_and_quarantine_use_one_scan_without_python_udfs(
    spark, sample_dir, reports, shuffles
):
    plan = explain_plan(
        scan_lines(read_table(spark, sample_dir, "ride_lines").select("line"), reports)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "partial_sum(cnt" in plan and "Python" not in plan and "Sort" not in plan


@pytest.mark.parametrize("name", ["parse_rides", "rejected_lines"])
def test_validation_splits_each_line_once_without_shuffling(spark, empty_dir, name):
    with written_plans() as plans:
        JOBS[name](spark, empty_dir)
    (plan,) = plans
    assert plan.count("split(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name, columns",
    [
        ("missing_hours", READING_COLUMNS),
        ("stuck_counters", READING_COLUMNS),
        ("seasonal_decomposition", READING_COLUMNS),
        ("daily_totals", {*READING_COLUMNS, "network_id"}),
        ("monthly_change_causes", {*READING_COLUMNS, "network_id"}),
        ("week_hour_profile", {"network_id", "ts", "cnt"}),
        ("field_profile", {"network_id", "line"}),
    ],
)
def test_job_reads_only_required_columns_in_one_scan(spark, sample_dir, name, columns):
    assert get_scanned_columns(JOBS[name](spark, sample_dir)) == [columns]


def test_holiday_effect_filters_dates_before_shuffling_readings(spark, sample_dir):
    plan = explain_plan(JOBS["holiday_effect"](spark, sample_dir))
    assert plan.index("LeftSemi") > plan.rindex("Exchange hashpartitioning(station_id")


def test_all_backtest_methods_share_one_sort(spark, sample_dir):
    assert explain_plan(JOBS["report_backtest"](spark, sample_dir)).count("Sort [") == 1


def test_short_runs_are_filtered_after_one_sort_and_before_aggregation(spark):
    series = spark.createDataFrame(
        [(1, hour, hour) for hour in range(9)], "station_id int, hour_no long, cnt int"
    )
    plan = explain_plan(find_constant_runs(series, 8))
    pre_filter_plan = plan[plan.rindex("Filter") :]
    assert "Aggregate" not in pre_filter_plan and pre_filter_plan.count("Sort [") == 1


def test_day_shape_components_shuffles_readings_before_pivoting(spark, empty_dir):
    with written_plans() as plans:
        JOBS["day_shape_components"](spark, empty_dir)
    (plan,) = plans
    assert (
        plan.rindex("partial_max(") < plan.index("Exchange")
        and plan.count("Exchange") == 2
    )
