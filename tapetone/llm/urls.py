"""Allow or block pages by URL, using explicit rules first and then host reputation.

Reputation comes from two personalised PageRank runs over the host link graph. Trust is seeded at
allowed hosts and propagates along links, since good sites rarely link to bad ones. Distrust is
seeded at blocked hosts and propagates in reverse, to the hosts that link to them.

In addition to the links in its pages, each host has edges to and from its parent domain. A new
subdomain with no inbound links therefore inherits the reputation of its siblings.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.llm.runtime import (
    Materializer,
    join_groups,
    salt_join_sides,
    materialize,
    working_tables,
)

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_REPUTATION_KINDS = ("trust", "distrust")
# Strips the first label and any port, if at least two labels remain. IP addresses do not match.
_PARENT_DOMAIN_PATTERN = r"^[^.]+\.(.+\.[^.:0-9][^.:]*)(?::[0-9]*)?$"
_STEPS_PER_SUM = 16


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.25,
    shared_domains: Sequence[str] = (),
    **pagerank_options,
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id, host, path, rule, verdict, trust, distrust``. The longest matching rule
    applies. If none matches, a page is blocked when its host's distrust exceeds its trust by at
    least ``threshold``. A host's seed scores are the fractions of its pages that the rules allow
    and block. ``pagerank_options`` are passed to ``compute_host_reputation``. Hosts under
    ``shared_domains``, such as a public suffix or a blog service, are not treated as siblings.

    A null URL, or one without ``://``, has an empty host and path, no reputation, and is allowed.
    Null HTML has no links. Duplicate rows and null ids are processed normally, extra columns are
    ignored, and empty input produces empty output.
    """
    rule_results_df = apply_rules(pages, rules)
    seed_scores = [
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("double")).alias(kind)
        for kind, verdict in zip(_REPUTATION_KINDS, (ALLOW, BLOCK), strict=True)
    ]
    seeds = materialize(
        rule_results_df.groupBy("host").agg(
            F.count("*").alias("members"), *seed_scores
        ),
        "url-seeds",
    )
    links = (
        extract_host_links(pages)
        .union(build_domain_links(seeds, shared_domains))
        .distinct()
    )
    reputation_df = compute_host_reputation(links, seeds, **pagerank_options)
    hosts = (
        seeds.select("host", "members")
        .join(reputation_df, "host", "left")
        .fillna(0.0, _REPUTATION_KINDS)
    )

    reputation_verdict = F.when(
        F.col("distrust") - F.col("trust") >= threshold, BLOCK
    ).otherwise(ALLOW)
    joined_df = join_groups(
        rule_results_df, materialize(hosts, "url-hosts"), "host", spread_by="page_id"
    )
    verdict = F.coalesce("verdict", reputation_verdict).alias("verdict")
    return joined_df.select(
        "page_id", "host", "path", "rule", verdict, *_REPUTATION_KINDS
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict``; the last two are null if no rule matches.

    The longest matching rule takes precedence, with ties resolved in favour of blocking.
    """
    host, path = F.col("host"), F.col("path")
    rule_cases = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    no_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    parsed_df = pages.select(
        "page_id", _url_host().alias("host"), _url_part(2).alias("path")
    )
    matched_df = parsed_df.withColumn("chosen", F.coalesce(*rule_cases, no_rule))
    return matched_df.select("page_id", "host", "path", "chosen.rule", "chosen.verdict")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``origin, target`` links between hosts, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINK_PATTERN), F.lit(1))
    )
    links = pages.select(
        _url_host().alias("origin"), F.explode_outer(targets).alias("target")
    )
    links = links.withColumn("target", _lower_ascii(F.col("target")))
    return links.filter(
        (F.col("origin") != "") & (F.col("origin") != F.col("target"))
    ).distinct()


def build_domain_links(
    hosts: DataFrame, shared_domains: Sequence[str] = ()
) -> DataFrame:
    """Return ``origin, target`` edges in both directions between each ``host`` and its parent.

    Top-level domains and ``shared_domains`` are excluded as parents because they have many owners.
    """
    parents_df = hosts.select(
        "host", F.regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1).alias("parent")
    )
    edges_df = parents_df.filter(~F.col("parent").isin("", *shared_domains))
    return edges_df.union(edges_df.select("parent", "host")).toDF("origin", "target")


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host, trust, distrust`` for every host reachable from a seed.

    ``links`` holds distinct ``origin, target`` pairs, and ``seeds`` has one row per ``host`` with
    its initial ``trust`` and ``distrust``. The random walk continues with probability ``damping``
    and restarts from the seeds otherwise, or at a dangling node. Each score is normalized to sum
    to its seed total, so thresholds are independent of graph size. Iteration stops once the
    residual mass is below ``tolerance`` times the initial mass.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    with working_tables(links.sparkSession, "reputation") as checkpoint:
        edges_df = checkpoint(
            links.select(F.inline(F.array(*map(_directed_edge, _REPUTATION_KINDS))))
        )
        out_degrees_df = checkpoint(
            edges_df.groupBy("node").agg(F.count("*").alias("members"))
        )
        edges_df, out_degrees_df = map(
            checkpoint,
            salt_join_sides(edges_df, out_degrees_df, "node", spread_by="next"),
        )
        initial_df = seeds.unpivot(
            "host", list(_REPUTATION_KINDS), "kind", "mass"
        ).filter(F.col("mass") > 0)
        initial_df = checkpoint(
            initial_df.select(F.struct("kind", "host").alias("node"), "mass")
        )

        def step(frontier_df: DataFrame) -> DataFrame:
            transitions_df = frontier_df.join(out_degrees_df, "node").join(
                edges_df, ["node", "salt"]
            )
            contribution = damping * F.col("mass") / F.col("members")
            return _sum_mass_by_node(
                transitions_df.select(
                    F.col("next").alias("node"), contribution.alias("mass")
                )
            )

        mass_df = _propagate_mass(initial_df, step, damping, tolerance, checkpoint)
        initial_mass = _total_mass_by_kind(initial_df)
        total_mass = _total_mass_by_kind(mass_df)
        scores = [
            _sum_abs_mass(kind) * (initial_mass[kind] / (total_mass[kind] or 1.0))
            for kind in _REPUTATION_KINDS
        ]
        reputation_df = (
            mass_df.groupBy("node.host").agg(*scores).toDF("host", *_REPUTATION_KINDS)
        )
        return materialize(reputation_df, "host-reputation")


def _propagate_mass(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
    checkpoint: Materializer,
) -> DataFrame:
    """Return ``node, mass`` summed over ``initial_df`` and all subsequent frontiers.

    Mass trapped within a site decays slowest, and is either stationary or oscillating. Once a
    frontier is just a damped copy of the one two steps earlier, the tail is a geometric series. See
    Haveliwala et al., "Computing PageRank using Power Extrapolation" (2003).
    """
    decay = damping**2
    initial_mass = _total_mass_by_kind(initial_df)
    previous_df = initial_df.limit(0)
    frontier_df = initial_df
    frontiers = [initial_df]
    frontier_mass = extrapolation_error = initial_mass
    while any(
        min(frontier_mass[kind], extrapolation_error[kind])
        > tolerance * initial_mass[kind]
        for kind in _REPUTATION_KINDS
    ):
        two_steps_ago_df = previous_df
        previous_df = frontier_df
        frontier_df = checkpoint(step(frontier_df))
        frontier_mass = _total_mass_by_kind(frontier_df)
        extrapolation_error = _total_mass_by_kind(
            _scale_mass(
                _sum_mass_by_node(frontier_df, _scale_mass(two_steps_ago_df, -decay)),
                1 / (1 - decay),
            )
        )
        frontiers.append(frontier_df)
        if len(frontiers) > _STEPS_PER_SUM:
            frontiers = [checkpoint(_sum_mass_by_node(*frontiers))]

    should_extrapolate = F.col("node.kind").isin(
        [k for k in _REPUTATION_KINDS if extrapolation_error[k] < frontier_mass[k]]
    )
    tail_df = _scale_mass(
        previous_df.union(frontier_df).filter(should_extrapolate), decay / (1 - decay)
    )
    return checkpoint(_sum_mass_by_node(*frontiers, tail_df))


def _directed_edge(kind: str) -> Column:
    """Convert a link to a directed edge: forward for trust, reversed for distrust."""
    endpoints = ("origin", "target") if kind == "trust" else ("target", "origin")
    src, dst = (
        F.struct(F.lit(kind).alias("kind"), F.col(endpoint).alias("host"))
        for endpoint in endpoints
    )
    return F.struct(src.alias("node"), dst.alias("next"))


def _sum_mass_by_node(*dfs: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy("node")
        .agg(F.sum("mass").alias("mass"))
    )


def _scale_mass(mass_df: DataFrame, factor: float) -> DataFrame:
    return mass_df.withColumn("mass", F.col("mass") * factor)


def _total_mass_by_kind(mass_df: DataFrame) -> dict[str, float]:
    return (
        mass_df.agg(*(_sum_abs_mass(kind).alias(kind) for kind in _REPUTATION_KINDS))
        .first()
        .asDict()
    )


def _sum_abs_mass(kind: str) -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("node.kind") == kind, F.abs("mass"))), F.lit(0.0)
    )


def _url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))


def _url_host() -> Column:
    return _lower_ascii(_url_part(1))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
