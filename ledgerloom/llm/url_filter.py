"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix
form a contiguous interval. These intervals are either nested or disjoint. After sorting the URLs
together with the interval endpoints, a sweep line that pushes each rule at its start and pops it at
its end finds all rules that match each URL. The first sweep matches hosts, and the second matches
paths under each matched host.

Neither table is broadcast, so there is no limit on the number of rules. Keys are range-partitioned
into similarly sized ranges, which splits a hot host by path. Only built-in functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.llm.frames import hash_sample, stored, with_lookup_columns
from ledgerloom.operators.skew import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The host stack is a bitmask stored in a long, with one bit per label count.
_MAX_RULE_LABELS = 63
# Sampling for range boundaries: keys sampled per range, and the byte length they are truncated to.
_SAMPLE_PER_RANGE, _SAMPLE_KEY_BYTES = 20, 512
_PUSH, _PROBE, _POP = 1, 0, -1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to `pages`, which must have a `url` column.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    runs from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. `rule` is the host and path of the longest match. Ties go to
    the longer host, and conflicting verdicts for the same rule resolve to block. If no rule
    matches, `rule` is null and the verdict is `default`.

    Rules without a host or verdict are ignored, and a null path matches every path. A verdict other
    than allow or block, or a rule host with more than 63 labels, raises an error. All pages are
    preserved, including duplicates, and either table may be empty. Added columns overwrite input
    columns of the same name; all others pass through.
    """
    rules = stored(_prepare_rules(rules), "url-rules")
    host = _lower_ascii(_extract_url_part(1))
    path = _extract_url_part(2)
    addresses = pages.select(host.alias("host"), path.alias("path")).distinct()
    host_matches = stored(
        _match_host_suffixes(stored(addresses, "addresses"), rules), "rule-hosts"
    )
    priority = F.struct(F.length("top.rule"), F.length("rule_host"))
    best_matches = (
        _match_longest_path_prefix(host_matches, rules)
        .groupBy("host", "path")
        .agg(F.max_by("top", priority).alias("top"))
        .select(F.concat("host", "path").alias("address"), "top.*")
    )
    return with_lookup_columns(
        pages,
        best_matches,
        lambda matched: {
            "host": host,
            "path": path,
            "rule": matched["rule"],
            "verdict": F.coalesce(matched["verdict"], F.lit(default)),
        },
        key={"address": F.concat(host, path)},
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split_host_labels() -> Column:
    return F.split("host", r"\.")


def _reversed_host() -> Column:
    """`www.example.net` as `net.example.www.`; the last dot keeps `example` from `examples`."""
    return F.concat(F.array_join(F.reverse(_split_host_labels()), "."), F.lit("."))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Validate rules, drop those that can never match, and deduplicate by host and path."""
    verdict = (
        F.when(
            F.size(_split_host_labels()) > _MAX_RULE_LABELS,
            F.raise_error("a rule has too many labels"),
        )
        .when(
            ~F.col("verdict").isin(ALLOW, BLOCK),
            F.raise_error("a rule has an unknown verdict"),
        )
        .otherwise(F.col("verdict"))
    )
    path = F.coalesce("path", F.lit(""))
    return (
        rules.where(F.col("host").rlike(r"\A[^/?#]+\z") & ~path.rlike("[?#]"))
        .where(F.col("verdict").isNotNull())
        .groupBy(_lower_ascii(F.col("host")).alias("host"), path.alias("path"))
        .agg(
            F.when(F.bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
        )
    )


def _match_host_suffixes(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per address and matching `rule_host` (the same host or a parent domain).

    Every host on the stack is a suffix of the address's host, so its label count identifies it.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.size(_split_host_labels()) - 1
    )
    events = _build_sweep_events(
        addresses.withColumn("key", F.concat(_reversed_host(), "path")),
        rules.select(_reversed_host().alias("key"), bit.alias("bit")).distinct(),
    )
    with_stack = events.withColumn(
        "stack", F.sum(F.col("step") * F.col("bit")).over(_cumulative_window())
    )
    suffix_sizes = F.sequence(
        F.lit(1), F.least(F.size(_split_host_labels()), F.lit(_MAX_RULE_LABELS))
    )
    active_sizes = F.filter(suffix_sizes, lambda size: F.getbit("stack", size - 1) == 1)
    hosts = F.transform(
        active_sizes,
        lambda size: F.array_join(F.slice(_split_host_labels(), -size, size), "."),
    )
    probes = with_stack.where((F.col("step") == _PROBE) & (F.col("stack") > 0))
    return probes.select("host", "path", F.explode(hosts).alias("rule_host"))


def _match_longest_path_prefix(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `top`, the rule for `rule_host` with the longest matching path; drop unmatched rows."""
    # Paths never contain `#`, so it is a safe separator. Appending the host lets a path shared by
    # many hosts spread across several ranges.
    probe_key = F.concat("rule_host", F.lit("/"), "path", F.lit("#"), "host")
    events = _build_sweep_events(
        addresses.withColumn("key", probe_key),
        rules.select(
            F.concat("host", F.lit("/"), "path").alias("key"),
            F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("entry"),
        ),
    )
    # The top of the stack is the entry most recently pushed at the current depth.
    pushed = F.when(F.col("step") == _PUSH, F.col("entry"))
    return (
        events.withColumn("depth", F.sum("step").over(_cumulative_window()))
        .withColumn(
            "top", F.last(pushed, ignorenulls=True).over(_cumulative_window("depth"))
        )
        .where((F.col("step") == _PROBE) & (F.col("depth") > 0))
    )


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    window = Window.partitionBy("key_range", *partition_cols).orderBy(
        "key", F.desc("step")
    )
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _build_sweep_events(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Union the probes with a push and a pop event for each prefix in every range it overlaps."""
    key = F.col("key")
    probes, prefixes = (
        df.withColumn("key", key.cast("binary")) for df in (probes, prefixes)
    )
    boundaries = _compute_range_boundaries(
        probes.select("key").union(prefixes.select("key"))
    )
    # 0xFF never occurs in UTF-8, so this sorts immediately after all keys with the prefix.
    end = F.concat(key, F.lit(b"\xff"))
    endpoints = F.array(
        F.struct(key.alias("key"), F.lit(_PUSH).alias("step")),
        F.struct(end.alias("key"), F.lit(_POP).alias("step")),
    )
    key_ranges = F.explode(
        F.sequence(
            _find_range_partition(key, boundaries),
            _find_range_partition(end, boundaries),
        )
    )
    replicated = prefixes.withColumn("key_range", key_ranges)
    return probes.withColumns(
        {"key_range": _find_range_partition(key, boundaries), "step": F.lit(_PROBE)}
    ).unionByName(
        replicated.select(*replicated.drop("key").columns, F.inline(endpoints)),
        allowMissingColumns=True,
    )


def _compute_range_boundaries(keys: DataFrame) -> list[bytes]:
    """Sample boundaries that split `keys` into about one range per shuffle partition.

    The choice of boundaries affects only load balance, not correctness.
    """
    sampled_keys = hash_sample(
        keys, "key", _SAMPLE_PER_RANGE * get_shuffle_partitions(keys)
    )
    truncated_keys = sampled_keys.select(F.substring("key", 1, _SAMPLE_KEY_BYTES))
    sample = sorted(bytes(row[0]) for row in truncated_keys.collect())
    return sample[_SAMPLE_PER_RANGE::_SAMPLE_PER_RANGE]


def _find_range_partition(key: Column, boundaries: list[bytes]) -> Column:
    """Return the range index of `key`: the number of sorted `boundaries` <= it, by binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = F.expr(
        "array(" + ", ".join(f"X'{boundary.hex()}'" for boundary in boundaries) + ")"
    )
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
