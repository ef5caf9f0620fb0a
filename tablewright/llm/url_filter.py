"""Allow or block web pages using explicit rules, falling back to the host's reputation in the link graph.

Uses only DataFrame operations. Rules and scores are computed once per host and then joined to the pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, unique_column_name
from tablewright.llm.link_graph import extract_host_links, compute_host_reputation
from tablewright.llm.urls import lower_ascii, url_host, url_path
from tablewright.operators.joins import attach
from tablewright.sources.scratch import pin

ALLOW, BLOCK = "allow", "block"
# For scale, a blocked seed host starts with a distrust score of 1.
MIN_DISTRUST = 0.05


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    min_distrust: float = MIN_DISTRUST,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule`` and ``verdict``, and its host's ``trust`` and ``distrust``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches pages on its host or any subdomain
    whose path starts with the rule's path. The longest rule takes precedence; ties go to the longer host, then to the
    blocking rule. A page with no matching rule is blocked if its host is a blocked seed, or if its distrust is at least
    ``min_distrust`` and exceeds its trust. See ``compute_host_reputation`` for details on seeds and scores.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no links. Rules and
    seeds containing nulls are ignored, and duplicate rules, seeds and links count once. Each input row produces one
    output row regardless of URL length, and empty input returns no rows. Input columns with the same names as the
    added columns are overwritten.
    """
    host = url_host(col(url_column))
    path = url_path(col(url_column))
    reputation = compute_host_reputation(
        extract_host_links(pages, url_column, html_column), trusted, blocked
    )
    host_lookup = match_rules_by_host(pages.select(host.alias("host")), rules).join(
        reputation, "host", "full"
    )
    join_key = unique_column_name(pages, "_host")
    info_column = unique_column_name(pages, "_host_facts")
    joined = attach(
        pages.withColumn(join_key, host),
        pin(host_lookup.select("host", F.struct("*")).toDF(join_key, info_column)),
        [join_key],
    )

    host_info = col(info_column)
    rule = F.array_max(
        F.filter(
            host_info["rules"], lambda candidate: F.startswith(path, candidate["path"])
        )
    )
    trust, distrust = (
        F.coalesce(host_info[score], F.lit(0.0)) for score in ("trust", "distrust")
    )
    is_distrusted = host_info["is_blocked_seed"] | (
        (distrust >= min_distrust) & (distrust > trust)
    )
    verdict = F.coalesce(rule["verdict"], F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    output_columns = {
        "host": col(join_key),
        "path": path,
        "rule": rule["name"],
        "verdict": verdict,
    }
    return joined.withColumns(
        {**output_columns, "trust": trust, "distrust": distrust}
    ).drop(join_key, info_column)


def match_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` that apply to each distinct ``host``, including those of its parent domains.

    Hosts without rules are omitted. The rule structs compare by precedence.
    """
    domain = lower_ascii(F.col("host"))
    rule_name = F.concat(domain, "path").alias("name")
    rule_struct = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        "path",
        rule_name,
    )
    valid_rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .select(domain.alias("domain"), rule_struct.alias("rule"))
    )
    [(max_labels,)] = valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).collect()

    domains = F.expr(
        f"array_distinct(transform(sequence(1, {max_labels or 1}), n -> substring_index(host, '.', -n)))"
    )
    candidates = (
        hosts.select("host")
        .distinct()
        .select("host", F.explode(domains).alias("domain"))
    )
    return (
        attach(candidates, valid_rules, ["domain"], "inner")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules"))
    )
