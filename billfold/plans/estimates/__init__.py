"""Sketch-based approximate aggregations: single pass, bounded memory, no shuffle of raw keys."""

from billfold.plans.estimates.sketches import (
    approx_active_accounts,
    approx_column_cardinality,
    approx_dominant_keys,
    approx_order_value_quantiles,
)

__all__ = [
    "approx_active_accounts",
    "approx_column_cardinality",
    "approx_dominant_keys",
    "approx_order_value_quantiles",
]
