"""URL filtering with allow/block rules, falling back to link-based host reputation.

The rules also provide the seed scores: a host's trust is the fraction of its pages that they allow,
and its distrust is the fraction that they block. Trust propagates along links between hosts as
personalised PageRank (TrustRank, Gyöngyi et al., 2004). Distrust propagates in reverse, because a
host controls its outbound links but not its inbound ones (Anti-Trust Rank, Krishnan and Raj, 2006).
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.documents import ascii_lower, literal_table
from skymart.operators.skew import salted_join
from skymart.scratch import Workspace

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_MAX_DOMAIN_LENGTH = 253


@dataclass(frozen=True)
class Rule:
    """An allow/block rule matching URLs on `host` or its subdomains with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"a rule allows or blocks a host in lower case, unlike {self}"
            )


@dataclass(frozen=True)
class PropagationSettings:
    """Reputation propagation parameters and the thresholds for blocking a host.

    Scores are not normalised, so thresholds are independent of crawl size. A host whose pages are
    all blocked by rules has a distrust of at least `1 - damping`. Propagation stops after `steps`
    hops. In any graph, longer paths account for at most `damping ** (steps + 1)` of the total seed
    score, which is 3.3% by default.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.01
    distrust_per_trust: float = 2.0
    link_subdomains: bool = (
        True  # Add links in both directions between a host and its parent domain.
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`, `html`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and the host's `trust` and `distrust`. The
    longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked
    when its host's distrust passes both thresholds. A URL that is null or lacks `://` has an empty
    host and path and no reputation, and is allowed. A null `html` has no links. Duplicate rows and
    null ids are classified like any other row.
    """
    with Workspace(pages.sparkSession, "hosts") as workspace:
        parsed = pages.select(
            "page_id",
            ascii_lower(_url_part(1)).alias("host"),
            _url_part(2).alias("path"),
            F.array_distinct(
                F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
            ).alias("targets"),
        )
        rule_results = _apply_rules(parsed.drop("targets"), rules)
        seeds = workspace.store(_seed_scores(rule_results))
        links = parsed.select("host", F.explode("targets").alias("target")).select(
            F.col("host").alias("source"), ascii_lower(F.col("target")).alias("target")
        )
        if propagation.link_subdomains:
            links = links.union(_subdomain_links(seeds))
        scores = workspace.result(
            host_reputation(links.filter("source != ''"), seeds, propagation, workspace)
        )
    trust = F.col("trust")
    distrust = F.col("distrust")
    is_distrusted = (distrust >= propagation.min_distrust) & (
        distrust > propagation.distrust_per_trust * trust
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return (
        salted_join(rule_results, scores, ["host"], "left", counted=parsed)
        .fillna(0.0, ["trust", "distrust"])
        .select(
            "page_id", "host", "path", "rule", verdict.alias("verdict"), trust, distrust
        )
    )


def host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings,
    workspace: Workspace,
) -> DataFrame:
    """Propagate each seed `host`'s `trust` and `distrust` over the `source` to `target` links.

    Links are deduplicated and self-links are ignored. The scores of dangling nodes are not
    redistributed. Both sides of each iteration's join are materialized, so adaptive query
    execution can split the skewed partitions of high-degree hosts.
    """
    edges = workspace.store(
        _weighted_edges(workspace.store(links.filter("source != target").distinct()))
    )
    score_cols = ("trust", "distrust")
    restart_prob = 1 - propagation.damping
    restart = seeds.select(
        "host", *((F.col(c) * restart_prob).alias(c) for c in score_cols)
    )
    scores = workspace.store(restart)
    for _ in range(propagation.steps):
        contribs = edges.join(scores, "host").select(
            "receiver",
            *(F.col(c) * F.col(f"{c}_share") * propagation.damping for c in score_cols),
        )
        summed = (
            restart.union(contribs)
            .groupBy("host")
            .agg(*(F.sum(c).alias(c) for c in score_cols))
        )
        previous, scores = scores, workspace.store(summed)
        workspace.release(previous)
    return scores


def _url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group), F.lit(""))


def _apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the best matching `rule` and its `verdict`, with one join per rule-host label count."""
    all_matches = F.array().cast(
        "array<struct<length: int, verdict: string, rule: string>>"
    )
    rule = F.concat("host", "path")
    details = F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))
    joined = urls
    for num_labels in sorted({rule.host.count(".") + 1 for rule in rules}):
        rule_rows = [
            asdict(rule) for rule in rules if rule.host.count(".") + 1 == num_labels
        ]
        domain_col = f"domain_{num_labels}"
        rules_col = f"rules_{num_labels}"
        rules_by_domain = (
            literal_table(
                urls.sparkSession,
                rule_rows,
                "verdict: string, host: string, path: string",
            )
            .groupBy(F.col("host").alias(domain_col))
            .agg(
                F.collect_list(F.struct("path", details.alias("details"))).alias(
                    rules_col
                )
            )
        )
        join_condition = F.substring_index("host", ".", -num_labels) == F.col(
            domain_col
        )
        joined = joined.join(F.broadcast(rules_by_domain), join_condition, "left")
        matches = F.filter(
            rules_col, lambda entry: F.col("path").startswith(entry["path"])
        )["details"]
        all_matches = F.concat(all_matches, F.coalesce(matches, F.array()))
    return joined.withColumn("best", F.array_max(all_matches)).select(
        *urls.columns, "best.rule", "best.verdict"
    )


def _seed_scores(rule_results: DataFrame) -> DataFrame:
    """Compute the fraction of each host's pages that rules allow (trust) and block (distrust)."""
    return (
        rule_results.filter(F.col("host") != "")
        .groupBy("host")
        .agg(
            (F.count_if(F.col("verdict") == ALLOW) / F.count("*")).alias("trust"),
            (F.count_if(F.col("verdict") == BLOCK) / F.count("*")).alias("distrust"),
        )
    )


def _subdomain_links(hosts: DataFrame) -> DataFrame:
    """Link subdomains and their parents both ways, up to the two-label domain. Skips IP addresses."""
    num_labels = F.size(F.split("host", r"\."))
    is_domain_name = ~F.col("host").rlike(r"^[0-9.:]+$") & (
        F.length("host") <= _MAX_DOMAIN_LENGTH
    )
    parent_links = (
        hosts.filter(is_domain_name & (num_labels > 2))
        .withColumn("labels", F.explode(F.sequence(F.lit(3), num_labels)))
        .selectExpr(
            "substring_index(host, '.', -labels) AS child",
            "substring_index(host, '.', 1 - labels) AS parent",
        )
    )
    return parent_links.union(parent_links.select("parent", "child"))


def _weighted_edges(links: DataFrame) -> DataFrame:
    """Build degree-normalised forward (trust) and reverse (distrust) edges for each link."""
    edges = links.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (host, receiver, is_forward)"
    )
    degrees = edges.groupBy("host", "is_forward").count()
    return salted_join(edges, degrees, ["host", "is_forward"]).select(
        "host",
        "receiver",
        (F.col("is_forward").cast("int") / F.col("count")).alias("trust_share"),
        ((~F.col("is_forward")).cast("int") / F.col("count")).alias("distrust_share"),
    )
