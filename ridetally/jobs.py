"""Registry of jobs that run on the standard tables, keyed by name. Each job takes `(spark, data_dir)`."""

from ridetally.plans.demand import (
    breakdowns,
    docks,
    estimates,
    rankings,
    trends,
    weather,
)
from ridetally.plans.ingest import (
    compaction,
    corrected_counts,
    export,
    file_counts,
    history,
    typed_rides,
)
from ridetally.plans.models import (
    backtest,
    daily_levels,
    day_shapes,
    decomposition,
    effects,
    forecast,
    outages,
    prediction,
    rhythms,
    temperature_bands,
)
from ridetally.plans.quality import (
    counters,
    deliveries,
    feed_audits,
    latency,
    line_checks,
    missing_weather,
    repairs,
    resends,
    thermometers,
)
from ridetally.plans.reports import (
    bundle,
    by_network,
    consolidated,
    feed,
    incremental,
    labels,
    single,
)
from ridetally.streaming import alerts, corrected_totals, feed_tables, lines

JOBS = {
    job.__name__: job
    for job in (
        single.count_per_hour,
        single.avg_per_hour_temp,
        single.avg_per_hour_wind,
        single.avg_per_day_holiday,
        single.avg_per_day_season,
        single.avg_per_month_weekend,
        single.pair_lines,
        single.mean_pair_lines,
        bundle.all_reports,
        by_network.count_per_hour_by_network,
        incremental.incremental_temp_report,
        feed.feed_reports,
        feed.report_error_bars,
        consolidated.consolidated_reports,
        labels.label_rides,
        labels.hour_of_day,
        labels.month_of_year,
        labels.day_name,
        labels.temp_bucket,
        labels.wind_bucket,
        labels.season_name,
        typed_rides.parse_rides,
        typed_rides.rejected_lines,
        file_counts.upsert_ride_files,
        compaction.compact_readings,
        corrected_counts.merge_corrections,
        corrected_counts.restated_monthly_totals,
        history.count_history,
        export.export_ride_files,
        line_checks.strict_run_verdicts,
        line_checks.field_profile,
        repairs.repaired_lines,
        deliveries.delivery_audit,
        resends.resent_files,
        feed_audits.calendar_flag_audit,
        feed_audits.station_register_audit,
        latency.feed_latency,
        thermometers.thermometer_audit,
        counters.missing_hours,
        counters.fill_short_gaps,
        missing_weather.fill_missing_weather,
        counters.stuck_counters,
        counters.unusual_hours,
        breakdowns.demand_cube,
        breakdowns.week_hour_profile,
        breakdowns.count_spread,
        weather.weather_effect,
        weather.weather_correlations,
        weather.expected_rides_outlook,
        trends.daily_totals,
        trends.monthly_year_on_year,
        trends.monthly_change_causes,
        trends.holiday_effect,
        rankings.station_peak_hours,
        rankings.busiest_hours,
        rankings.station_ranking,
        docks.dock_plan,
        estimates.approx_count_quantiles,
        estimates.approx_coverage,
        estimates.sampled_temp_report,
        effects.demand_factors,
        effects.weather_regression,
        temperature_bands.learned_temperature_bands,
        backtest.report_backtest,
        daily_levels.smoothed_daily_demand,
        daily_levels.level_shifts,
        decomposition.seasonal_decomposition,
        rhythms.similar_stations,
        rhythms.station_usage_clusters,
        day_shapes.day_shape_components,
        prediction.demand_model,
        prediction.busy_hour_classifier,
        forecast.week_ahead_forecast,
        forecast.next_week_forecast,
        outages.estimate_outage_rides,
        lines.stream_count_per_hour,
        lines.stream_ingest_lines,
        feed_tables.stream_weather_means,
        feed_tables.stream_daily_totals,
        feed_tables.stream_station_state,
        corrected_totals.stream_corrected_totals,
        alerts.stream_silent_stations,
        alerts.stream_surge_alerts,
    )
}
