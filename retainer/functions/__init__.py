"""Reusable column expressions."""

from retainer.functions.columns import (
    dashboard_band, flag, full_name, indicator, model_band, priority_rank, profile_band, ratio,
    round_half_up, stored_band, weighted_sum,
)

__all__ = [
    "dashboard_band", "flag", "full_name", "indicator", "model_band", "priority_rank",
    "profile_band", "ratio", "round_half_up", "stored_band", "weighted_sum",
]
