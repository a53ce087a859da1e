"""Traffic source and device classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.text import blank_as_null, contains_any

DIRECT = "direct"
UTM_SOURCE_PATTERN = r"(?s)\A[^?]*+\?(?:.*?&)??((?i:utm[^&]source)=[^&]*+)"

# Substrings that identify a search engine or social network, matched anywhere in the referrer.
SEARCH_REFERRERS = ("google", "bing", "yahoo", "duckduckgo")
SOCIAL_REFERRERS = ("facebook", "instagram", "t.co", "twitter", "linkedin", "pinterest")

# Substrings that identify a user agent as a phone or a tablet.
MOBILE_AGENTS = ("mobile", "iphone", "android")
TABLET_AGENTS = ("ipad", "tablet")


def extract_utm_source_param(page_url: Column) -> Column:
    """Extract the first raw ``utm_source=...`` parameter from the query string.

    The name is case-insensitive and its underscore matches any single character. The parameter is
    not URL-decoded and keeps any trailing URL fragment, which is why ``parse_url`` is not used.
    """
    first_match = F.get(F.regexp_extract_all(page_url, F.lit(UTM_SOURCE_PATTERN), 1), 0)
    return F.when(page_url.contains("="), first_match)


def extract_param_value(parameter: Column) -> Column:
    """Return the substring after the first equals sign."""
    return F.substr(parameter, F.instr(parameter, "=") + 1)


def marketing_channel(utm_source: Column, lowercase_referrer: Column) -> Column:
    """Return the lowercased UTM source, falling back to a channel derived from the referrer."""
    referrer_channel = (
        F.when(blank_as_null(lowercase_referrer).isNull(), DIRECT)
        .when(contains_any(lowercase_referrer, SEARCH_REFERRERS), "organic_search")
        .when(contains_any(lowercase_referrer, SOCIAL_REFERRERS), "social")
        .otherwise("referral")
    )
    return F.coalesce(F.lower(utm_source), referrer_channel)


def device_category(lowercase_user_agent: Column) -> Column:
    """Classify a user agent as mobile, tablet or desktop. Mobile takes precedence over tablet."""
    return (
        F.when(contains_any(lowercase_user_agent, MOBILE_AGENTS), "mobile")
        .when(contains_any(lowercase_user_agent, TABLET_AGENTS), "tablet")
        .otherwise("desktop")
    )
