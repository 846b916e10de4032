"""Registry of built-in reports. Each takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartilha.analytics import municipalities, pupils, regions, targets
from cartilha.models import (
    factors,
    interventions,
    measurement,
    next_year,
    schools,
    series,
    similarity,
)
from cartilha.plans import (
    alarms,
    audits,
    batch,
    bronze,
    gold,
    history,
    metrics,
    monitored,
    open_lake,
    quality,
    silver,
)
from cartilha.streaming import (
    alerts,
    closing,
    events,
    landing,
    live_results,
    publishing,
    runs,
    throughput,
    traffic,
)

type Report = Callable[[SparkSession, str], DataFrame]

_ALL_REPORTS = (
    bronze.bronze_ingest_job,
    bronze.snapshot_manifest,
    silver.clean_municipal_results,
    silver.clean_municipal_targets,
    silver.silver_states,
    silver.silver_municipalities,
    silver.silver_job,
    gold.state_ranking,
    gold.state_evolution,
    gold.municipal_summary,
    gold.top_ranked_states,
    gold.top_state_movers,
    gold.gold_job,
    batch.batch_end_to_end,
    batch.backfill_municipal_summary,
    open_lake.publish_open_lake,
    history.scan_csv_gzip,
    history.infer_csv_schema,
    history.read_snapshot_as_of,
    history.snapshot_diff,
    history.result_revision_history,
    history.upsert_municipal_results,
    history.delivery_quality_trend,
    quality.quality_suite_job,
    quality.quality_summary,
    quality.extended_quality_checks,
    quality.check_municipal_ranges,
    quality.quarantine_bad_results,
    audits.silver_row_accounting,
    audits.column_completeness,
    audits.duplicate_keys,
    audits.unparsed_numbers,
    audits.orphan_municipalities,
    audits.target_match_coverage,
    metrics.publish_run_metrics,
    metrics.metric_daily_statistics,
    metrics.ingestion_volume_drops,
    metrics.approx_ingestion_time_percentiles,
    metrics.stale_tables,
    alarms.alarm_quality,
    alarms.alarm_ingestion,
    alarms.alarm_episodes,
    monitored.monitored_run,
    events.parse_events,
    publishing.publish_events,
    publishing.stream_end_to_end,
    runs.stream_scheduled_runs,
    landing.land_events_stream,
    landing.quarantine_events,
    landing.compact_event_store,
    landing.replay_quarantined_events,
    throughput.stream_batch_counts,
    throughput.stream_sliding_error_rate,
    live_results.stream_hourly_state_rates,
    live_results.stream_live_ranking,
    live_results.stream_upsert_state_results,
    alerts.stream_drop_alerts,
    alerts.stream_alarms,
    closing.stream_closed_alarms,
    traffic.overwritten_events,
    traffic.event_lateness,
    traffic.approx_distinct_events,
    traffic.misrouted_events,
    traffic.streamed_vs_published,
    municipalities.municipal_ranking,
    municipalities.weakest_municipalities_per_state,
    municipalities.municipal_evolution,
    municipalities.decline_streaks,
    municipalities.priority_without_target,
    targets.yearly_target_attainment,
    targets.status_transitions,
    targets.forecast_rate_2030,
    targets.target_revisions,
    targets.pupils_short_of_target,
    regions.municipal_summary_rollup,
    regions.regional_inequality,
    regions.network_gap,
    regions.level_distribution,
    regions.reconcile_states_with_municipalities,
    pupils.pupil_literacy_indicator,
    pupils.indicator_vs_published,
    pupils.school_ranking,
    pupils.pupil_percentiles,
    pupils.intervention_uplift,
    pupils.score_variance_decomposition,
    pupils.approx_score_quantiles,
    measurement.stratified_audit_sample,
    measurement.bootstrap_rate_errors,
    measurement.rake_nonresponse_weights,
    schools.shrunken_school_means,
    series.anomalous_rate_drops,
    series.fill_missing_years,
    factors.socioeconomic_drivers,
    factors.explain_regional_gap,
    interventions.intervention_impact_model,
    interventions.allocate_intervention_budget,
    similarity.cluster_vulnerability,
    similarity.peer_municipalities,
    next_year.predict_next_year_rate,
    next_year.classify_at_risk,
)

REPORTS: dict[str, Report] = {report.__name__: report for report in _ALL_REPORTS}
