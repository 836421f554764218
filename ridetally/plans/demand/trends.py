"""Demand trends: daily totals, period-over-period changes and holiday effects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.functions.calendar import (
    DAYS_PER_WEEK,
    HOURS_PER_WEEK,
    epoch_day,
    hour_number,
    month_start,
)
from ridetally.operators.messages import (
    filter_complete_messages,
    current_readings,
    load_messages,
    load_readings,
)
from ridetally.sources.tables import read_table


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute the daily total, seven-day moving average and year-to-date total per network.

    Days without readings are omitted rather than counted as 0. The windows run over one row per day.
    """
    day = epoch_day(F.col("ride_date"))
    rolling_window = (
        Window.partitionBy("network_id").orderBy(day).rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    ytd_window = Window.partitionBy("network_id", F.year("ride_date")).orderBy(day)
    return (
        readings.groupBy("network_id", F.col("ts").cast("date").alias("ride_date"))
        .agg(
            F.sum("cnt").alias("total_count"),
            F.count_distinct("station_id").alias("station_count"),
            F.count("*").alias("readings"),
        )
        .withColumn("avg_7_days", F.avg("total_count").over(rolling_window))
        .withColumn("year_to_date", F.sum("total_count").over(ytd_window))
    )


def compare_year_over_year(messages: DataFrame) -> DataFrame:
    """Compare the mean count per network, month and weekend flag with the same month of the prior year."""
    month_no = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("network_id", "is_weekend")
        .orderBy(month_no)
        .rangeBetween(-12, -12)
    )
    return (
        filter_complete_messages(messages)
        .filter(F.col("is_weekend").isNotNull())
        .groupBy(
            "network_id", month_start(F.col("ts")).alias("month_start"), "is_weekend"
        )
        .agg(F.count("*").alias("row_count"), F.avg("cnt").alias("avg_count"))
        .withColumn("prior_avg_count", F.max("avg_count").over(prior_year_window))
        .withColumn("ratio", F.try_divide("avg_count", "prior_avg_count"))
    )


def decompose_monthly_changes(readings: DataFrame) -> DataFrame:
    """Decompose each network's month-over-month change into four additive components.

    A network is included if it has readings in the current or prior month. Stations that report in
    only one of the two contribute their entire total. For the rest, the change in hours reported is
    valued at the prior month's mean, and the residual is attributed to demand. A month without readings
    has a total of 0, so a network's changes sum to its latest total. Only the month after the end of
    the dataset is excluded, using a global window over one row per network and month.
    """
    hours, total, prior_hours, prior_total = map(
        F.col, ("hours", "total", "prior_hours", "prior_total")
    )
    expected_total = hours * (prior_total / prior_hours)
    components = {
        "from_new_stations": F.when(prior_hours.isNull(), total),
        "from_lost_stations": F.when(hours.isNull(), -prior_total),
        "from_hours_reported": expected_total - prior_total,
        "from_demand": total - expected_total,
    }
    is_prior = F.col("months_on") == 1
    return (
        readings.groupBy(
            "network_id", "station_id", month_start(F.col("ts")).alias("month")
        )
        .agg(F.count("*").alias("hours"), F.sum("cnt").alias("total"))
        # Emit each station-month twice: as the current period and as the next month's prior period.
        .withColumn("months_on", F.explode(F.lit([0, 1])))
        .groupBy(
            "network_id",
            "station_id",
            F.add_months("month", "months_on").alias("month_start"),
        )
        .agg(
            *(
                F.sum(F.when(~is_prior, F.col(name))).alias(name)
                for name in ("hours", "total")
            ),
            *(
                F.sum(F.when(is_prior, F.col(name))).alias(f"prior_{name}")
                for name in ("hours", "total")
            ),
        )
        .groupBy("network_id", "month_start")
        .agg(
            F.zeroifnull(F.sum(prior_total)).alias("prior_total"),
            F.zeroifnull(F.sum(total)).alias("total_count"),
            *(
                F.zeroifnull(F.sum(change)).alias(name)
                for name, change in components.items()
            ),
        )
        .withColumn("beyond_data", F.max("month_start").over(Window.partitionBy()))
        .filter(F.col("month_start") < F.col("beyond_data"))
        .drop("beyond_data")
    )


def compare_holidays(
    messages: DataFrame, holidays: DataFrame, control_weeks: int = 2
) -> DataFrame:
    """Compare rides per network and holiday with the same stations and hours in the surrounding weeks.

    Holidays come from the `holidays` table, not the stations' flag. Readings with no non-holiday control
    within `control_weeks` on either side are excluded. Each window holds one reading per week.

    Only holidays and their control dates are shuffled. The filter uses the dates of all networks,
    because a station may change network.
    """
    unique_holidays = holidays.groupBy("network_id", "holiday_on").agg(
        F.min("holiday_name").alias("holiday_name"), F.lit(True).alias("listed")
    )
    shifted_dates = (
        F.date_add("holiday_on", weeks * DAYS_PER_WEEK)
        for weeks in range(-control_weeks, control_weeks + 1)
    )
    required_dates = holidays.select(
        F.explode(F.array(*shifted_dates)).alias("needed_on")
    )
    control_hours = control_weeks * HOURS_PER_WEEK
    hour_no = hour_number(F.col("ts"))
    control_window = (
        Window.partitionBy("station_id", F.pmod(hour_no, HOURS_PER_WEEK))
        .orderBy(hour_no)
        .rangeBetween(-control_hours, control_hours)
    )
    return (
        current_readings(
            messages.join(
                required_dates,
                F.col("ts").cast("date") == F.col("needed_on"),
                "left_semi",
            )
        )
        .withColumn("holiday_on", F.col("ts").cast("date"))
        .join(unique_holidays, ["network_id", "holiday_on"], "left")
        .withColumn(
            "usual",
            F.avg(F.when(F.col("listed").isNull(), F.col("cnt"))).over(control_window),
        )
        .filter(F.col("listed") & F.col("usual").isNotNull())
        .groupBy("network_id", "holiday_on", "holiday_name")
        .agg(
            F.count("*").alias("readings"),
            F.sum("cnt").alias("holiday_total"),
            F.sum("usual").alias("usual_total"),
        )
        .withColumn("effect", F.try_divide("holiday_total", "usual_total"))
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's daily rides, with a seven-day moving average and year-to-date total."""
    return compute_daily_totals(load_readings(spark, data_dir))


def monthly_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each network's monthly mean rides year over year, separately for weekends and weekdays."""
    return compare_year_over_year(load_messages(spark, data_dir))


def monthly_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each network's month-over-month change to new and lost stations, hours reported and demand."""
    return decompose_monthly_changes(load_readings(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's rides with the same stations and hours in the surrounding weeks."""
    return compare_holidays(
        load_messages(spark, data_dir), read_table(spark, data_dir, "holidays")
    )
