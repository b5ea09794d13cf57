"""Run an analysis on a directory of Parquet tables and print or save the result."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from cartlens.jobs import publishing
from cartlens.learning import (
    demand,
    embeddings,
    patterns,
    propensity,
    recommendations,
    segments,
)
from cartlens.plans import (
    affinity,
    audience,
    browsing,
    catalogue,
    charts,
    drift,
    estimates,
    growth,
    journeys,
    merchandise,
    quality,
    reports,
    rollups,
    trends,
    visits,
)
from cartlens.sinks.console import PREVIEW_ROWS, preview
from cartlens.sources import csv_checks, star_schema, tables
from cartlens.warehouse import (
    dated_reports,
    dimensional_model,
    event_table,
    item_dimension,
    upkeep,
    user_summary,
)

# Each analysis takes a SparkSession and the input data directory.
ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        affinity.approx_similar_users,
        affinity.copurchase_groups,
        affinity.items_bought_together,
        affinity.similar_items,
        audience.category_audience_overlap,
        audience.first_purchase_curve,
        audience.repurchase_report,
        audience.retention_cohorts,
        audience.rfm_scores,
        audience.rolling_active_users,
        browsing.item_communities,
        browsing.item_pagerank,
        catalogue.item_price_history,
        catalogue.purchase_price_audit,
        catalogue.unsold_items,
        charts.behavior_distribution,
        charts.feed_category_gmv,
        charts.feed_daily_trend,
        charts.feed_hourly,
        charts.feed_province_top10,
        charts.feed_top_items,
        csv_checks.csv_file_audit,
        csv_checks.csv_quarantine,
        dated_reports.daily_report_refresh,
        demand.category_gmv_forecast,
        demand.price_demand_fit,
        dimensional_model.dimensional_model_job,
        drift.delivery_drift_check,
        embeddings.item_embeddings,
        estimates.approx_heavy_hitters,
        estimates.approx_order_value_quantiles,
        estimates.approx_uv_reports,
        estimates.user_sample,
        estimates.uv_sketch_rollup,
        event_table.event_table_backfill,
        event_table.event_table_merge,
        growth.cohort_value,
        growth.trending_items,
        growth.weekly_sales_bridge,
        growth.weekly_user_lifecycle,
        item_dimension.item_dimension_upsert,
        journeys.cart_abandonment,
        journeys.conversion_funnel,
        journeys.purchase_attribution,
        journeys.time_to_purchase,
        merchandise.item_abc_classes,
        merchandise.price_band_report,
        merchandise.province_category_preference,
        merchandise.top_items_per_category,
        patterns.frequent_category_sequences,
        patterns.frequent_category_sets,
        propensity.purchase_propensity,
        publishing.publish_catalog_tables,
        publishing.publish_database_tables,
        publishing.publish_report_files,
        quality.arrival_delay_report,
        quality.dedupe_events,
        quality.log_column_profile,
        quality.report_reconciliation,
        recommendations.item_recommendations,
        recommendations.recommendation_hit_rates,
        reports.category_report,
        reports.daily_report,
        reports.hourly_report,
        reports.overall_report,
        reports.province_report,
        reports.star_schema_category_report,
        reports.top_items_report,
        rollups.area_rollup,
        rollups.period_report,
        rollups.report_cube,
        segments.user_segments,
        star_schema.star_schema_events,
        tables.clean_events,
        trends.category_daily_trend,
        trends.category_traffic_anomalies,
        trends.weekday_hour_grid,
        upkeep.dormant_user_erasure,
        upkeep.event_table_compaction,
        user_summary.user_summary_upsert,
        visits.behavior_transitions,
        visits.burst_users,
        visits.daily_visit_report,
        visits.peak_concurrency,
        visits.user_sessions,
    )
}


def add_options(parser: ArgumentParser) -> None:
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {analysis.__doc__}" for name, analysis in ANALYSES.items()
    )
    parser.add_argument(
        "name", choices=ANALYSES, metavar="NAME", help="one of the analyses below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds user_behavior.parquet and the other tables",
    )
    parser.add_argument(
        "--output",
        help="new Parquet folder for the whole result; without it the first rows print",
    )
    parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="rows to print, or 0 for all"
    )
    parser.add_argument(
        "--store",
        help="folder for the tables that the analysis keeps; name it again to resume",
    )


def execute(spark: SparkSession, options: Namespace) -> None:
    analysis = ANALYSES[options.name]
    if options.store and "output" not in inspect.signature(analysis).parameters:
        raise SystemExit(f"{options.name} keeps no tables, so it takes no --store")
    result = (
        analysis(spark, options.data, output=options.store)
        if options.store
        else analysis(spark, options.data)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        preview({options.name: result}, options.rows or None)
