"""Predicates that classify events by name. All are case-insensitive and false for a null name.

The audit, the transaction model and load monitoring each define a purchase differently. This is
intentional; ``reconcile_revenue_definitions`` reports the resulting differences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact event names that the audit treats as add-to-cart and purchase events.
AUDIT_CART_NAMES = ("add_to_cart", "add_to_cart_item", "add_to_cart_event")
AUDIT_PURCHASE_NAMES = ("purchase", "transaction", "order_complete")

# Substrings that identify a purchase in the transaction model and in load monitoring.
# An underscore is a single-character wildcard, so "Checkout Completed" matches.
PURCHASE_KEYWORDS = ("checkout_completed", "purchase", "order_complete")
MONITORED_KEYWORDS = ("checkout", "purchase", "order_complete")

# The tracker's event names for the funnel steps before a purchase.
CART_STEP = "add_to_cart"
CHECKOUT_STEP = "checkout_started"


def name_in(name: Column, *names: str) -> Column:
    """Return whether the full, untrimmed name matches one of the given lowercase names."""
    return name.isNotNull() & F.lower(name).isin(*names)


def _name_contains_any(name: Column, keywords: Sequence[str]) -> Column:
    pattern = "(?s)" + "|".join(keywords).replace("_", ".")
    return name.isNotNull() & F.lower(name).rlike(pattern)


def is_audit_cart(name: Column) -> Column:
    """Return whether the audit treats the event as an add-to-cart."""
    return name_in(name, *AUDIT_CART_NAMES)


def is_audit_purchase(name: Column) -> Column:
    """Return whether the audit treats the event as a purchase."""
    return name_in(name, *AUDIT_PURCHASE_NAMES)


def is_purchase(name: Column) -> Column:
    """Return whether the event belongs to a transaction."""
    return _name_contains_any(name, PURCHASE_KEYWORDS)


def is_monitored_purchase(name: Column) -> Column:
    """Return whether load monitoring expects the event to have an amount."""
    return _name_contains_any(name, MONITORED_KEYWORDS)
