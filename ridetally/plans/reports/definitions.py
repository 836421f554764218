"""Grouping keys and measures for each report, and the shared aggregation that computes any set of reports.

Rows are pre-aggregated by the combination of labels in use, and only these partial aggregates are
expanded per report. Each input row is therefore aggregated once, map-side, regardless of data skew
or the number of reports. The final aggregates hold a row count and total per report and group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.operators.lines import any_null

# Placeholder for a key column that is not part of the grouping.
ALL = "all"

TOTAL = "total_count"
MEAN = "avg_count"
GROUP_COLUMNS = ("report", "key1", "key2")
AGGREGATE_SCHEMA = (
    "report string, key1 string, key2 string, row_count bigint, total_count bigint"
)


@dataclass(frozen=True)
class Report:
    """A report of the total or unweighted mean of `cnt`, grouped by one or two label columns."""

    name: str
    keys: tuple[str, ...]
    measure: str

    @property
    def measure_type(self) -> str:
        return "bigint" if self.measure == TOTAL else "double"

    def rejects(self, count_col: str = "cnt") -> Column:
        """Return whether `count_col` or any of this report's keys is null. Other labels are ignored."""
        return any_null(count_col, *self.keys)

    def group(self) -> Column:
        """Return the `GROUP_COLUMNS` struct for a partial aggregate, or null if this report rejects it."""
        key2 = F.col(self.keys[1]) if len(self.keys) > 1 else F.lit(ALL)
        return F.when(
            ~self.rejects(TOTAL), group_struct(self.name, F.col(self.keys[0]), key2)
        )

    def result(self, aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Select this report's rows from `aggregates`, using the report's column names."""
        keys = [
            F.col(column).alias(key)
            for column, key in zip(GROUP_COLUMNS[1:], self.keys)
        ]
        value = F.col(TOTAL) if self.measure == TOTAL else mean_count()
        return aggregates.filter(F.col("report") == self.name).select(*by, *keys, value)


COUNT_PER_HOUR = Report("count_per_hour", ("hour",), TOTAL)
AVG_PER_HOUR_TEMP = Report("avg_per_hour_temp", ("hour", "temp_category"), MEAN)
AVG_PER_HOUR_WIND = Report("avg_per_hour_wind", ("hour", "wind_category"), MEAN)
AVG_PER_DAY_HOLIDAY = Report("avg_per_day_holiday", ("day_of_week", "is_holiday"), MEAN)
AVG_PER_DAY_SEASON = Report("avg_per_day_season", ("day_of_week", "season"), MEAN)
AVG_PER_MONTH_WEEKEND = Report("avg_per_month_weekend", ("month", "is_weekend"), MEAN)

REPORTS = (
    COUNT_PER_HOUR,
    AVG_PER_HOUR_TEMP,
    AVG_PER_HOUR_WIND,
    AVG_PER_DAY_HOLIDAY,
    AVG_PER_DAY_SEASON,
    AVG_PER_MONTH_WEEKEND,
)


def get_grouping_keys(reports: Sequence[Report]) -> list[str]:
    """Return the distinct grouping keys used by `reports`."""
    return list(dict.fromkeys(key for report in reports for key in report.keys))


def group_struct(report_name: str, key1: Column, key2: Column) -> Column:
    values = (F.lit(report_name), key1, key2)
    return F.struct(*(value.alias(name) for name, value in zip(GROUP_COLUMNS, values)))


def count_and_total() -> list[Column]:
    """Return expressions for `row_count` and the 64-bit `total_count` of `cnt`, both exact and additive across runs."""
    return [F.count("*").alias("row_count"), F.sum("cnt").alias(TOTAL)]


def merge_count_and_total() -> list[Column]:
    """Return expressions that merge the partial aggregates produced by `count_and_total`."""
    return [F.sum("row_count").alias("row_count"), F.sum(TOTAL).alias(TOTAL)]


def mean_count() -> Column:
    return (F.col(TOTAL) / F.col("row_count")).alias(MEAN)


def explode_groups(
    partial_aggregates: DataFrame, groups: Sequence[Column]
) -> DataFrame:
    """Explode each partial aggregate into one row per non-null group, adding `GROUP_COLUMNS`."""
    return partial_aggregates.select("*", F.inline(F.array(*groups))).filter(
        F.col("report").isNotNull()
    )


def aggregate_reports(
    labelled: DataFrame, reports: Sequence[Report], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate labelled rows for `reports`, with `by` as extra grouping keys. Every row must have a non-null `cnt`."""
    partial_aggregates = labelled.groupBy(*by, *get_grouping_keys(reports)).agg(
        *count_and_total()
    )
    exploded = explode_groups(
        partial_aggregates, [report.group() for report in reports]
    )
    return exploded.groupBy(*by, *GROUP_COLUMNS).agg(*merge_count_and_total())
