"""Engagement, retention and monetization analytics for online games, on Apache Spark."""

from playtally.operators.daily import Basis
from playtally.queries import run_query
from playtally.settings import CheckoutRules, RegularRules, ReportingWindow
from playtally.sources.tables import Tables
from playtally.telemetry import Telemetry

__all__ = [
    "Basis",
    "CheckoutRules",
    "RegularRules",
    "ReportingWindow",
    "Tables",
    "Telemetry",
    "run_query",
]
