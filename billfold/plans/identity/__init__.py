"""Entity resolution jobs for accounts and advertiser names."""

from billfold.plans.identity.accounts import (
    advertiser_identity_clusters,
    ultimate_parent_revenue,
)

__all__ = [
    "advertiser_identity_clusters",
    "ultimate_parent_revenue",
]
