"""Models that suggest values missing from the reference lists and predict future outcomes.

Each is trained inside its job, on historical or labelled rows only, and returns the held-out
ground truth alongside its predictions so that it can be evaluated from the result.
"""

from billfold.plans.models.advertisers import advertiser_lapse_risk, advertiser_segments
from billfold.plans.models.revenue import expected_line_price, forecast_market_revenue

__all__ = [
    "advertiser_lapse_risk",
    "advertiser_segments",
    "expected_line_price",
    "forecast_market_revenue",
]
