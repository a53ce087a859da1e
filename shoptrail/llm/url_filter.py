"""Classify URLs by prefix rules and a block list of any size, using only built-in expressions.

A size-bounded blocked Bloom filter of the listed canonical URLs is broadcast, which rules out
nearly every page without a shuffle. Only candidate matches are shuffled, for an exact hash join
with the block list that removes the false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import salted_left_join, store

ALLOW, BLOCK = "allow", "block"
VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "canonical_url", "is_listed")

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|\z)"

# A block is one cache line, and a URL sets one bit in each 64-bit word of its block.
BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS


class UrlRule(NamedTuple):
    """Allows or blocks the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


class BlockedBloomFilter(NamedTuple):
    """A filter of ``size`` blocks. ``blocks`` has a ``(block, words)`` row per non-empty block."""

    blocks: DataFrame
    size: int


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters, and
    duplicate and trailing slashes. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = F.regexp_replace(url_path(url), r"/\.?(?=/|\z)", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def _block_index(key: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_positions(key: Column) -> list[Column]:
    """Return the bit position that a key sets in each word of its block."""
    key_hash = F.xxhash64(key, F.lit(1))
    positions = (
        F.shiftright(key_hash, 6 * word).bitwiseAND(63) for word in range(BLOCK_WORDS)
    )
    return [position.cast("int") for position in positions]


def build_bloom_filter(
    keys: DataFrame, bits_per_key: float = 16, max_bytes: int = 1 << 26
) -> BlockedBloomFilter:
    """Build a filter from one column of keys. Hitting ``max_bytes`` only adds false positives."""
    key = F.col(keys.columns[0])
    target_bytes = min(keys.count() * bits_per_key / 8, max_bytes)
    num_blocks = max(1, math.ceil(target_bytes / BLOCK_BYTES))
    one = F.lit(1).cast("bigint")
    words = [
        F.bit_or(F.call_function("shiftleft", one, bit)) for bit in _bit_positions(key)
    ]
    blocks = keys.groupBy(_block_index(key, num_blocks).alias("block")).agg(
        F.array(*words).alias("words")
    )
    return BlockedBloomFilter(store(blocks), num_blocks)


def probe_bloom_filter(
    df: DataFrame, key: Column, bloom: BlockedBloomFilter
) -> DataFrame:
    """Add ``is_possible``, which is false only if the row's key is definitely not in the filter."""
    bit_checks = [
        F.getbit(F.col("words")[word], bit) == 1
        for word, bit in enumerate(_bit_positions(key))
    ]
    is_possible = reduce(and_, bit_checks, key.isNotNull() & F.col("words").isNotNull())
    return (
        df.join(
            F.broadcast(bloom.blocks),
            _block_index(key, bloom.size) == F.col("block"),
            "left",
        )
        .withColumn("is_possible", is_possible)
        .drop("block", "words")
    )


def _longest_matching_rule(
    rules: Iterable[UrlRule], host: Column, path: Column
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    matches = []
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict, r), reverse=True
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must either {ALLOW} or {BLOCK}: {rule}")
        host_matches = F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
        rule_struct = F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        matches.append(F.when(host_matches & path.startswith(rule.path), rule_struct))
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Iterable[UrlRule] = (),
    bits_per_url: float = 16,
    max_filter_bytes: int = 1 << 26,
) -> DataFrame:
    """Add an allow or block ``verdict`` to ``pages``, which must have ``page_id`` and ``url``.

    ``rules`` is a small, hand-written set. The longest match sets the verdict and is reported in
    ``rule``. If none matches, a page is blocked when ``is_listed`` is true, meaning that its
    ``canonical_url`` equals that of a ``url`` in ``block_list``. Also adds ``host`` and ``path``.
    The Bloom filter's size affects how many pages are shuffled, but never a verdict.

    A URL that is null or lacks ``://`` has an empty host and path, is not listed and is allowed.
    Long URLs are not truncated. Each input row is returned exactly once, even with duplicate pages
    or block list entries. Input columns are preserved, except that the added columns replace any
    of the same name. An empty block list blocks nothing, and empty input returns no rows.
    """
    key = F.col("canonical_url")
    canonical = canonical_url(F.col("url")).alias("canonical_url")
    listed_urls = store(block_list.select(canonical).distinct().dropna())
    bloom = build_bloom_filter(listed_urls, bits_per_url, max_filter_bytes)

    keyed_pages = pages.drop(*VERDICT_COLUMNS).select(
        F.struct("*").alias("page"), canonical
    )
    probed_pages = probe_bloom_filter(keyed_pages, key, bloom)
    block_list_lookup = listed_urls.withColumn("is_listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    joined_candidates = salted_left_join(
        probed_pages.filter("is_possible"),
        block_list_lookup,
        "canonical_url",
        F.col("page.page_id"),
    )
    non_candidates = probed_pages.filter(~F.col("is_possible"))

    url = F.col("page.url")
    is_listed = F.coalesce("is_listed", F.lit(False))
    return (
        joined_candidates.unionByName(non_candidates, allowMissingColumns=True)
        .withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn(
            "fitting", _longest_matching_rule(rules, F.col("host"), F.col("path"))
        )
        .withColumns(
            {
                "rule": F.col("fitting.name"),
                "verdict": F.coalesce(
                    "fitting.verdict", F.when(is_listed, BLOCK), F.lit(ALLOW)
                ),
                "is_listed": is_listed,
            }
        )
        .select("page.*", *VERDICT_COLUMNS)
    )
