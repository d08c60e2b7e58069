"""Scalar column functions used by the cleaning steps and the reports."""

from adweave.functions.scalar import (
    audit_stamp,
    geo_features,
    interval,
    rounded_ratio,
    spend_tier,
    time_features,
    within_tolerance,
)

__all__ = [
    "audit_stamp",
    "geo_features",
    "interval",
    "rounded_ratio",
    "spend_tier",
    "time_features",
    "within_tolerance",
]
