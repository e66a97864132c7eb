"""Check that every query with an exact result matches the schema and rows of its reference SQL."""

import pytest

from playtally.plans import (
    account_history,
    account_history_sql,
    approximate,
    approximate_sql,
    charts,
    charts_sql,
    engagement,
    engagement_sql,
    incremental,
    incremental_sql,
    kpis,
    kpis_sql,
    monetization,
    monetization_sql,
    predictions,
    predictions_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    charts.kpi_report_run: charts_sql.OUTPUT_SIZES,
    charts.retention_series: charts_sql.RETENTION_SERIES,
    charts.monthly_rollup: charts_sql.MONTHLY_ROLLUP,
    charts.conversion_report: charts_sql.CONVERSION_REPORT,
    charts.first_time_conversion: charts_sql.FIRST_TIME_CONVERSION,
    charts.payer_conversion: charts_sql.PAYER_CONVERSION,
    charts.cohort_conversion: charts_sql.COHORT_CONVERSION,
    charts.customer_share: charts_sql.CUSTOMER_SHARE,
    charts.purchase_rate: charts_sql.PURCHASE_RATE,
    charts.latest_arpmac: charts_sql.LATEST_ARPMAC,
    charts.run_rate_grid: charts_sql.RUN_RATE_GRID,
    kpis.daily_kpis: kpis_sql.DAILY_KPIS,
    kpis.daily_kpis_calendar: kpis_sql.DAILY_KPIS_CALENDAR,
    kpis.reporting_calendar: kpis_sql.REPORTING_CALENDAR,
    kpis.new_users: kpis_sql.NEW_USERS,
    kpis.daily_totals: kpis_sql.DAILY_TOTALS,
    kpis.new_customers: kpis_sql.NEW_CUSTOMERS,
    kpis.daily_revenue: kpis_sql.DAILY_REVENUE,
    kpis.daily_actives: kpis_sql.DAILY_ACTIVES,
    kpis.period_entrants: kpis_sql.PERIOD_ENTRANTS,
    kpis.period_to_date_actives: kpis_sql.PERIOD_TO_DATE_ACTIVES,
    kpis.returning_dod: kpis_sql.RETURNING_DOD,
    kpis.returning_wow: kpis_sql.RETURNING_WOW,
    kpis.returning_mom: kpis_sql.RETURNING_MOM,
    kpis.rolling_regulars: kpis_sql.ROLLING_REGULARS,
    kpis.period_regulars: kpis_sql.PERIOD_REGULARS,
    kpis.cohort_accounts: kpis_sql.COHORT_ACCOUNTS,
    kpis.cohort_rollup: kpis_sql.COHORT_ROLLUP,
    kpis.retention_rates: kpis_sql.RETENTION_RATES,
    kpis.month_to_date_totals: kpis_sql.MONTH_TO_DATE_TOTALS,
    kpis.summary_kpis: kpis_sql.SUMMARY_KPIS,
    kpis.publish_views: kpis_sql.ROW_COUNTS,
    kpis.row_counts: kpis_sql.ROW_COUNTS,
    kpis.export_csv: kpis_sql.SUMMARY_KPIS,
    preparation.date_window: preparation_sql.DATE_WINDOW,
    preparation.eligible_accounts: preparation_sql.ELIGIBLE_ACCOUNTS,
    preparation.first_logins: preparation_sql.FIRST_LOGINS,
    preparation.first_purchases: preparation_sql.FIRST_PURCHASES,
    preparation.player_lifetime_dates: preparation_sql.PLAYER_LIFETIME_DATES,
    preparation.active_days: preparation_sql.ACTIVE_DAYS,
    preparation.valid_checkouts: preparation_sql.VALID_CHECKOUTS,
    preparation.priced_checkouts: preparation_sql.PRICED_CHECKOUTS,
    preparation.daily_payments: preparation_sql.DAILY_PAYMENTS,
    preparation.activity_spine: preparation_sql.ACTIVITY_SPINE,
    preparation.account_day_state: preparation_sql.ACCOUNT_DAY_STATE,
    account_history.period_flags: account_history_sql.PERIOD_FLAGS,
    account_history.previous_day_flags: account_history_sql.PREVIOUS_DAY_FLAGS,
    account_history.period_to_date_flags: account_history_sql.PERIOD_TO_DATE_FLAGS,
    account_history.first_seen_in_period: account_history_sql.FIRST_SEEN_IN_PERIOD,
    account_history.rolling_active_days: account_history_sql.ROLLING_ACTIVE_DAYS,
    account_history.period_active_days: account_history_sql.PERIOD_ACTIVE_DAYS,
    account_history.prior_period_flags: account_history_sql.PRIOR_PERIOD_FLAGS,
    quality.input_validation: quality_sql.INPUT_VALIDATION,
    quality.checkout_exclusion_audit: quality_sql.CHECKOUT_EXCLUSIONS,
    quality.duplicate_checkout_impact: quality_sql.DUPLICATE_CHECKOUT_IMPACT,
    quality.first_date_reconciliation: quality_sql.FIRST_DATE_RECONCILIATION,
    quality.late_arrival_profile: quality_sql.LATE_ARRIVAL_PROFILE,
    quality.kpi_restatement: quality_sql.KPI_RESTATEMENT,
    quality.kpi_anomalies: quality_sql.KPI_ANOMALIES,
    incremental.account_days_upsert: incremental_sql.MERGED_ACCOUNT_DAYS,
    incremental.daily_kpis_refresh: incremental_sql.REFRESHED_DAILY_KPIS,
    incremental.daily_kpis_backfill: incremental_sql.BACKFILLED_DAILY_KPIS,
    engagement.calendar_retention: engagement_sql.CALENDAR_RETENTION,
    engagement.trailing_actives: engagement_sql.TRAILING_ACTIVES,
    engagement.cohort_day_retention: engagement_sql.COHORT_DAY_RETENTION,
    engagement.cohort_retention_matrix: engagement_sql.COHORT_RETENTION_MATRIX,
    engagement.growth_accounting: engagement_sql.GROWTH_ACCOUNTING,
    engagement.segment_transitions: engagement_sql.SEGMENT_TRANSITIONS,
    engagement.activity_streaks: engagement_sql.ACTIVITY_STREAKS,
    engagement.player_survival: engagement_sql.PLAYER_SURVIVAL,
    engagement.player_comebacks: engagement_sql.PLAYER_COMEBACKS,
    engagement.daily_visits: engagement_sql.DAILY_VISITS,
    engagement.release_impact: engagement_sql.RELEASE_IMPACT,
    warehouse.lifetime_tables_build: warehouse_sql.ACCOUNT_LIFETIMES,
    monetization.cohort_value_curve: monetization_sql.COHORT_VALUE_CURVE,
    monetization.purchase_funnel: monetization_sql.PURCHASE_FUNNEL,
    monetization.repeat_purchase_gaps: monetization_sql.REPEAT_PURCHASE_GAPS,
    monetization.dormant_customers: monetization_sql.DORMANT_CUSTOMERS,
    monetization.regulars_monetization: monetization_sql.REGULARS_MONETIZATION,
    monetization.engagement_histogram: monetization_sql.ENGAGEMENT_HISTOGRAM,
    monetization.vintage_mix: monetization_sql.VINTAGE_MIX,
    monetization.starter_bundles: monetization_sql.STARTER_BUNDLES,
    monetization.revenue_mix: monetization_sql.REVENUE_MIX,
    monetization.revenue_bridge: monetization_sql.REVENUE_BRIDGE,
    monetization.revenue_concentration: monetization_sql.REVENUE_CONCENTRATION,
    monetization.top_spenders: monetization_sql.TOP_SPENDERS,
    monetization.purchase_attempt_outcomes: monetization_sql.PURCHASE_ATTEMPT_OUTCOMES,
    monetization.net_revenue: monetization_sql.NET_REVENUE,
    streams.stream_checkout_ingest: streams_sql.DISTINCT_PAYMENTS,
    streams.stream_daily_revenue: streams_sql.REVENUE_BY_PAYMENT_DAY,
    streams.stream_cohort_rollup: kpis_sql.COHORT_ROLLUP,
    streams.stream_period_actives: streams_sql.PERIOD_ACTIVES,
    streams.stream_regular_status: streams_sql.REGULAR_STATUS,
    streams.stream_account_days: preparation_sql.ACCOUNT_DAY_STATE,
    streams.stream_provisional_kpis: streams_sql.PROVISIONAL_KPIS,
    approximate.trailing_actives_approx: approximate_sql.TRAILING_USERS,
    approximate.heavy_accounts_approx: approximate_sql.HEAVY_ACCOUNTS,
    predictions.segment_forecast: predictions_sql.SEGMENT_FORECAST,
    predictions.month_end_projection: predictions_sql.MONTH_END_PROJECTION,
}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(
    spark, medium_dir, awkward_dir, empty_dir, overlapped, query, tables
):
    def check(query, tables):
        data_dir = {"sample": medium_dir, "awkward": awkward_dir, "empty": empty_dir}[
            tables
        ]
        assert_matches_sql(
            query(spark.newSession(), data_dir), data_dir, REFERENCE_SQL[query]
        )

    overlapped(check)


@pytest.mark.parametrize(
    "setting", ["spark.sql.ansi.enabled", "spark.sql.adaptive.enabled"]
)
@pytest.mark.parametrize(
    "query",
    [
        kpis.summary_kpis,
        quality.input_validation,
        quality.kpi_anomalies,
        streams.stream_account_days,
    ],
    ids=lambda query: query.__name__,
)
def test_results_unchanged_with_ansi_or_aqe_disabled(
    spark, awkward_dir, overlapped, query, setting
):
    def check(query, setting):
        session = spark.newSession()
        session.conf.set(setting, "false")
        assert_matches_sql(
            query(session, awkward_dir), awkward_dir, REFERENCE_SQL[query]
        )

    overlapped(check)
