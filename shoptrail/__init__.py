"""Clickstream analytics and data-quality jobs for web shops, written for Spark."""

from shoptrail.session import build_session, configure

__all__ = ["build_session", "configure"]
