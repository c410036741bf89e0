"""Reference SQL for every query whose full result can be expressed in SQL."""

from pulselake.queries import (
    analytics,
    analytics_sql,
    charts,
    charts_sql,
    daily,
    daily_sql,
    insights,
    insights_sql,
    loading,
    loading_sql,
    payloads,
    payloads_sql,
    quality,
    quality_sql,
    statistics,
    statistics_sql,
    time_series,
    time_series_sql,
)

SQL_BY_QUERY = {
    analytics.period_analytics: analytics_sql.PERIOD_ANALYTICS,
    analytics.analytics_document: analytics_sql.ANALYTICS_DOCUMENT_LEAVES,
    analytics.upsert_detailed_metrics: analytics_sql.UPSERT_DETAILED_METRICS,
    analytics.process_analytics_jobs: analytics_sql.PROCESS_ANALYTICS_JOBS,
    analytics.stream_refresh_analytics: analytics_sql.STREAM_REFRESH_ANALYTICS,
    analytics.ingest_during_analytics: analytics_sql.DAILY_VALUES_AFTER_TWO_RUNS,
    analytics.explain_missing_figures: analytics_sql.EXPLAIN_MISSING_FIGURES,
    analytics.manual_refresh: analytics_sql.MANUAL_REFRESH,
    analytics.run_scheduled_cycles: analytics_sql.DOCUMENTS_AFTER_HOURLY_CYCLES,
    charts.dashboard_overview: charts_sql.DASHBOARD_OVERVIEW,
    charts.dashboard_detail: charts_sql.DASHBOARD_DETAIL,
    charts.publish_live_pages: charts_sql.LIVE_PAGES,
    charts.detail_series: charts_sql.DETAIL_SERIES,
    charts.list_metrics: charts_sql.LIST_METRICS,
    charts.pivot_series: charts_sql.PIVOT_SERIES,
    charts.steps_with_status: charts_sql.STEPS_WITH_STATUS,
    charts.partial_days: charts_sql.PARTIAL_DAYS,
    charts.series_steps: charts_sql.SERIES_STEPS,
    charts.series_resting_hr: charts_sql.SERIES_RESTING_HR,
    charts.series_sleep: charts_sql.SERIES_SLEEP,
    charts.series_stress: charts_sql.SERIES_STRESS,
    charts.series_hrv: charts_sql.SERIES_HRV,
    charts.series_generic: charts_sql.SERIES_GENERIC,
    daily.collapse_daily: daily_sql.COLLAPSE_DAILY,
    daily.daily_metrics: daily_sql.DAILY_METRICS,
    daily.daily_metrics_long: daily_sql.DAILY_METRICS_LONG,
    daily.daily_metrics_with_bare_rows: daily_sql.DAILY_METRICS_WITH_BARE_ROWS,
    daily.daily_steps: daily_sql.DAILY_STEPS,
    daily.daily_heart_rate: daily_sql.DAILY_HEART_RATE,
    daily.daily_sleep: daily_sql.DAILY_SLEEP,
    daily.daily_stress: daily_sql.DAILY_STRESS,
    daily.daily_hrv: daily_sql.DAILY_HRV,
    daily.daily_battery_spo2: daily_sql.DAILY_BATTERY_SPO2,
    daily.daily_intraday_means: daily_sql.DAILY_INTRADAY_MEANS,
    daily.validated_daily_metrics: daily_sql.VALIDATED_DAILY_METRICS,
    daily.restate_daily_metrics: daily_sql.RESTATED_DAILY_VALUES,
    loading.ingest_payloads: loading_sql.INGEST_PAYLOADS,
    loading.ingest_whole_lists: loading_sql.INGEST_WHOLE_LISTS,
    loading.restore_cut_lists: daily_sql.STEPS_AROUND_RESTORED_LISTS,
    loading.trace_observations: loading_sql.TRACE_OBSERVATIONS,
    loading.stream_ingest: loading_sql.STREAM_INGEST,
    loading.rebuild_observations: loading_sql.REBUILD_OBSERVATIONS,
    loading.load_bare_summaries: loading_sql.LOAD_BARE_SUMMARIES,
    loading.upsert_observations: loading_sql.UPSERT_OBSERVATIONS,
    loading.read_during_load: loading_sql.INVENTORIES_DURING_LOAD,
    loading.migrate_bare_rows: loading_sql.MIGRATE_BARE_ROWS,
    loading.backfill_requests: loading_sql.BACKFILL_REQUESTS,
    payloads.read_payloads: payloads_sql.READ_PAYLOADS,
    payloads.screen_payloads: payloads_sql.SCREEN_PAYLOADS,
    payloads.shred_payloads: payloads_sql.SHRED_PAYLOADS,
    payloads.shred_scalars: payloads_sql.SHRED_SCALARS,
    payloads.shred_hrv: payloads_sql.SHRED_HRV,
    payloads.shred_sleep: payloads_sql.SHRED_SLEEP,
    payloads.shred_series: payloads_sql.SHRED_SERIES,
    payloads.shred_list: payloads_sql.SHRED_LIST,
    payloads.flatten_payloads: payloads_sql.FLATTEN_PAYLOADS,
    payloads.payload_schema_profile: payloads_sql.PAYLOAD_SCHEMA_PROFILE,
    payloads.payload_revisions: payloads_sql.PAYLOAD_REVISIONS,
    payloads.audit_empty_fetches: payloads_sql.FETCH_OUTCOMES,
    insights.dashboard_insights: insights_sql.DASHBOARD_INSIGHTS,
    insights.latest_analytics: insights_sql.LATEST_ANALYTICS,
    insights.kpi_summary: insights_sql.KPI_SUMMARY,
    insights.correlation_grid: insights_sql.CORRELATION_GRID,
    insights.top_correlations: insights_sql.TOP_CORRELATIONS,
    insights.pct_change_table: insights_sql.PCT_CHANGE_TABLE,
    insights.trend_table: insights_sql.TREND_TABLE,
    statistics.period_summary: statistics_sql.PERIOD_SUMMARY,
    statistics.deep_sleep_ratio: statistics_sql.DEEP_SLEEP_RATIO,
    statistics.metric_trends: statistics_sql.METRIC_TRENDS,
    statistics.correlation_matrix: statistics_sql.CORRELATION_MATRIX,
    statistics.important_correlations: statistics_sql.IMPORTANT_CORRELATIONS,
    statistics.lagged_correlations: statistics_sql.LAGGED_CORRELATIONS,
    statistics.summary_history: statistics_sql.SUMMARY_HISTORY,
    statistics.baseline_anomalies: statistics_sql.BASELINE_ANOMALIES,
    statistics.population_benchmarks: statistics_sql.POPULATION_BENCHMARKS,
    quality.validate_observations: quality_sql.VALIDATE_OBSERVATIONS,
    quality.validate_with_rule_table: quality_sql.VALIDATE_WITH_RULE_TABLE,
    quality.validation_errors: quality_sql.VALIDATION_ERRORS,
    quality.validation_type_stats: quality_sql.VALIDATION_TYPE_STATS,
    quality.quality_metrics: quality_sql.QUALITY_METRICS,
    quality.quality_recommendations: quality_sql.QUALITY_RECOMMENDATIONS,
    quality.overall_recommendations: quality_sql.OVERALL_RECOMMENDATIONS,
    quality.write_quality_report: quality_sql.QUALITY_REPORT_SUMMARY,
    quality.stream_validation: quality_sql.STREAM_VALIDATION,
    quality.check_constraints: quality_sql.CHECK_CONSTRAINTS,
    quality.missing_days: quality_sql.MISSING_DAYS,
    time_series.hourly_heart_rate: time_series_sql.HOURLY_HEART_RATE,
    time_series.recent_step_counts: time_series_sql.RECENT_STEP_COUNTS,
    time_series.daily_max_stress: time_series_sql.DAILY_MAX_STRESS,
    time_series.daily_avg_resting_hr: time_series_sql.DAILY_AVG_RESTING_HR,
    time_series.sleep_rhr_correlation: time_series_sql.SLEEP_RHR_CORRELATION,
    time_series.heart_rate_hourly: time_series_sql.HEART_RATE_HOURLY,
    time_series.refresh_heart_rate_hourly: time_series_sql.REFRESH_HEART_RATE_HOURLY,
    time_series.stream_heart_rate_hourly: time_series_sql.STREAM_HEART_RATE_HOURLY,
    time_series.stream_sliding_rollup: time_series_sql.SLIDING_ROLLUP,
    time_series.stream_daily_steps: time_series_sql.STREAM_DAILY_STEPS,
    time_series.stream_append_only_rollup: time_series_sql.APPEND_ONLY_ROLLUP,
}
