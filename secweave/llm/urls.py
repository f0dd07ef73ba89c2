"""Evaluate URLs against allow and block rules with a sort-merge range join, using only built-in functions.

With domain labels reversed, a host and all of its subdomains share a prefix (`com.example.`), and keys with the
same prefix form a contiguous interval in sort order. These intervals are either nested or disjoint, so a sweep
over the sorted keys only needs a stack of open intervals. The first sweep finds the rule hosts that match each
host, and the second finds the longest matching rule path for each of those. Rules are never broadcast, so the
rule table can be as large as the URL table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.llm.expressions import lower_ascii
from secweave.llm.frames import attach, text_or_empty
from secweave.llm.ordering import RangePartitionedRows
from secweave.operators.lookups import lookup
from secweave.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
UPPER_BOUND_SENTINEL = b"\xff"


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = True
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule`, and the `verdict`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix of the URL's.
    The longest combined host and path takes precedence; ties go to the longer host, then to `block`. If no rule
    matches, `rule` is null and the verdict is `default`. With `bare_hosts`, user info, a port and a trailing dot
    are ignored when matching hosts.

    A URL that is null or has no `://` gets an empty host and path, and no rule. Rules without a host or verdict
    are ignored, and a null path is treated as empty. Each row, including duplicates, is evaluated on its URL alone.
    Empty input produces empty output, and the added columns overwrite any with the same name.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    distinct_urls = materialize(parsed.select("host", "path").distinct())
    rules = materialize(_normalise_rules(rules))

    hostname = (
        F.regexp_replace("host", r"(?s)^.*@|\.?(?::[0-9]*)?\z", "")
        if bare_hosts
        else F.col("host")
    )
    hosts = (
        distinct_urls.select("host")
        .distinct()
        .withColumn("key", _reverse_host(hostname))
    )
    sites = _match_prefixes(
        hosts,
        rules.select(
            F.col("site").alias("key"), F.col("site").alias("entry")
        ).distinct(),
    )
    site_matches = lookup(
        distinct_urls,
        sites.select("host", F.explode("stack").alias("site")),
        "host",
        "inner",
    )

    key = F.concat("site", F.lit("/"), "path").alias("key")
    path_matches = _match_prefixes(
        site_matches.select("host", "path", key), rules.select(key, "entry")
    )
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("winner")
    )
    join_key = F.struct("host", "path")
    with_verdicts = attach(
        parsed, join_key, best_matches.select(join_key, "winner.rule", "winner.verdict")
    )
    return with_verdicts.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by reversed host (`site`) and `path`, adding an `entry` struct that sorts by precedence."""
    host = lower_ascii(F.btrim(text_or_empty("host"), F.lit(". ")))
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.format_string(f"A verdict is {ALLOW} or {BLOCK}, not '%s'", verdict)
    )
    deduplicated = (
        rules.filter((host != "") & verdict.isNotNull())
        .groupBy(host.alias("host"), text_or_empty("path").alias("path"))
        .agg(
            F.max(
                F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(verdict_error)
            ).alias("verdict")
        )
    )
    rule = F.concat("host", "path")
    entry = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        verdict,
    )
    return deduplicated.select(
        _reverse_host(F.col("host")).alias("site"), "path", entry.alias("entry")
    )


def _match_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return rows whose `key` starts with any of the distinct prefixes, with a `stack` of matching `entry` values.

    Each prefix pushes its entry at the start of its interval and pops it at the end. The running sum of these
    steps is the stack height, and each level up to that height holds the entry most recently pushed there.
    """
    key = F.col("key").cast("binary")
    pushes = prefixes.select(key.alias("key"), F.lit(1).alias("step"), "entry")
    pops = prefixes.select(
        F.concat(key, F.lit(UPPER_BOUND_SENTINEL)).alias("key"), F.lit(-1).alias("step")
    )
    events = df.withColumns({"key": key, "step": F.lit(0)})
    for bounds in (pushes, pops):
        events = events.unionByName(bounds, allowMissingColumns=True)

    height = F.col("height")
    sorted_events = RangePartitionedRows.of(events, "key", F.desc("step")).with_total(
        "height", F.col("step")
    )
    max_height = sorted_events.rows.agg(F.max(height)).first()[0] or 1
    levels = {
        f"level_{level}": F.when(height == level, F.col("entry"))
        for level in range(1, max_height + 1)
    }
    stack = F.slice(F.array(*levels), 1, height.cast("int"))
    matched = sorted_events.with_latest(levels).rows.filter(
        (F.col("step") == 0) & (height > 0)
    )
    return matched.select(*df.drop("key").columns, stack.alias("stack"))
