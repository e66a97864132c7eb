"""Monetization analyses: conversion, purchase timing and frequency, and revenue breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import attempts, purchasing, revenue
from playtally.settings import DEFAULT_WINDOW, ReportingWindow
from playtally.sources.tables import Source
from playtally.telemetry import Telemetry


def cohort_value_curve(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return cumulative conversion and revenue per player by monthly cohort and account age."""
    telemetry = Telemetry.read(spark, data, window)
    return purchasing.compute_cohort_value_curve(
        telemetry.members, telemetry.payment_days, window
    )


def purchase_funnel(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each monthly cohort's play, purchase and repeat purchase funnel, with time to first purchase."""
    telemetry = Telemetry.read(spark, data, window)
    return purchasing.compute_purchase_funnel(
        telemetry.members, telemetry.played_months, telemetry.payment_days
    )


def repeat_purchase_gaps(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the repeat purchase rate and median days to the next purchase, by purchase number."""
    return purchasing.compute_repeat_purchase_gaps(
        Telemetry.read(spark, data, window).daily_payments
    )


def dormant_customers(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each month's active customers who did not pay, with their last purchase, for win-back offers."""
    return purchasing.find_dormant_customers(Telemetry.read(spark, data, window).ledger)


def regulars_monetization(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly conversion and revenue for regulars, occasional players and newcomers."""
    return purchasing.compute_regulars_monetization(
        Telemetry.read(spark, data, window).ledger
    )


def engagement_histogram(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly users, payers and revenue by active day count, to help set the threshold for regulars."""
    return purchasing.compute_engagement_histogram(
        Telemetry.read(spark, data, window).log_ledger
    )


def vintage_mix(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly users, payers and revenue by first-login quarter, to compare older and newer cohorts."""
    return purchasing.compute_vintage_mix(
        Telemetry.read(spark, data, window).log_ledger
    )


def starter_bundles(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return new players' repeat purchases, upsells and revenue by first bundle, to help choose a starter offer."""
    telemetry = Telemetry.read(spark, data, window)
    return purchasing.summarize_first_purchase_bundles(
        telemetry.purchases, telemetry.members
    )


def revenue_mix(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly revenue and payers in total, by provider and by bundle, including unpriced bundles."""
    telemetry = Telemetry.read(spark, data, window)
    return revenue.compute_revenue_mix(telemetry.purchases, telemetry.players)


def revenue_bridge(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Break down month-over-month revenue change into new, reactivated, expansion, contraction and lost revenue."""
    return revenue.compute_revenue_bridge(
        Telemetry.read(spark, data, window).monthly_spend, window
    )


def revenue_concentration(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the share of each month's revenue that comes from its top spenders."""
    return revenue.compute_revenue_concentration(
        Telemetry.read(spark, data, window).monthly_spend
    )


def top_spenders(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Each month's 25 biggest spenders, with their place the month before."""
    return revenue.top_spenders(Telemetry.read(spark, data, window).monthly_spend)


def purchase_attempt_outcomes(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count successful, failed and abandoned purchase attempts by month and provider, with their unpaid value."""
    return attempts.summarize_attempt_outcomes(
        Telemetry.read(spark, data, window).attempts
    )


def net_revenue(
    spark: SparkSession, data: Source, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return monthly revenue net of duplicate messages and refunds, which the daily table does not remove."""
    return attempts.net_revenue(Telemetry.read(spark, data, window).attempts)
