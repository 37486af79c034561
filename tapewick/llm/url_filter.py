"""Allow or block pages by URL rules, falling back to link graph scores. Uses only DataFrame functions.

Pages that match a rule seed two personalized PageRanks over the host link graph. Trust propagates
forward along links, since good hosts rarely link to bad ones (Gyöngyi, Garcia-Molina and Pedersen, VLDB
2004). Distrust propagates backward, to hosts that link to bad ones (Krishnan and Raj, AIRWeb 2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tapewick.llm.frames import lower_ascii
from tapewick.llm.staging import StagingArea, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table for `classify_pages` from a short list of (host, path, verdict). Load long lists from files."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each page (`page_id`, `url`, `html`) as "allow" or "block".

    A rule (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest matching rule takes precedence, and "block" wins ties. A page
    with no matching rule is blocked if its host's distrust exceeds its trust by more than `threshold`.
    Each host is seeded with the fractions of its pages that rules allow and block, so a fully
    blocked host starts with a distrust of 1.

    Returns `page_id`, `host`, `path`, `rule` (the matched rule's host and path, or null), `verdict`,
    and the host's `trust` and `distrust` for every input row, including duplicates and null ids. A
    URL that is null or lacks "://" gets an empty host and path and is allowed. Null HTML has no links.
    A rule with a null path matches all paths. Rules with a missing host or unknown verdict are
    ignored, as are other columns. Empty input produces empty output.
    """
    parsed_pages = pages.select(
        "page_id",
        _extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
    )
    with StagingArea(pages.sparkSession) as staging:
        pages_with_rules = materialize(
            _with_matching_rule(parsed_pages, rules, staging)
        )
        links = staging.store(extract_host_links(pages))
        scores = compute_host_scores(
            links, _compute_seed_mass(pages_with_rules), damping, tolerance
        )
    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    fallback_verdict = when(distrust - trust > threshold, BLOCK).otherwise(ALLOW)
    return pages_with_rules.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", fallback_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`source`, `target`) host pairs from anchor tags, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    anchors = pages.select(
        _extract_host("url").alias("source"), explode(targets).alias("target")
    )
    links = anchors.withColumn("target", lower_ascii("target"))
    return links.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` (`host`, `verdict`, `mass`).

    `links` must be distinct. Each host adds incoming mass to its score and distributes a `damping`
    fraction of it evenly among its neighbors. This is personalized PageRank in units of seed mass,
    so thresholds are independent of graph size. Iteration stops when no host's residual mass
    exceeds `tolerance`.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1), and the tolerance above 0")
    spark = links.sparkSession
    with StagingArea(spark) as staging:
        transitions = staging.store(_build_transitions(links, damping, staging))
        current_staging = StagingArea(spark)
        state = current_staging.store(
            seeds.select("verdict", "host", "mass", col("mass").alias("score"))
        )
        while (state.agg(F.max("mass")).first()[0] or 0) > tolerance:
            previous_staging, current_staging = current_staging, StagingArea(spark)
            state = current_staging.store(_propagate_mass(state, transitions))
            previous_staging.discard()
    score_columns = [
        F.sum(when(col("verdict") == verdict, col("score")).otherwise(0.0)).alias(name)
        for name, verdict in (("trust", ALLOW), ("distrust", BLOCK))
    ]
    with current_staging:
        return materialize(state.groupBy("host").agg(*score_columns))


def _extract_url_part(url_column: str, group: int) -> Column:
    return regexp_extract(coalesce(url_column, lit("")), _HOST_AND_PATH_PATTERN, group)


def _extract_host(url_column: str) -> Column:
    return lower_ascii(_extract_url_part(url_column, 1))


def _with_matching_rule(
    parsed_pages: DataFrame, rules: DataFrame, staging: StagingArea
) -> DataFrame:
    """Add the best matching `rule` and its `verdict`. Rules are looked up once per host, by domain suffix."""
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        lower_ascii("host").alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = valid_rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(*[substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    rule_name = concat("suffix", "prefix")
    # The maximum struct is the longest rule. Ties go to "block", which sorts after "allow".
    ranked_rule = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "prefix"
    )
    host_suffixes = (
        parsed_pages.select("host").distinct().withColumn("suffix", explode(suffixes))
    )
    rules_by_host = staging.store(
        host_suffixes.join(valid_rules, "suffix")
        .groupBy("host")
        .agg(collect_set(ranked_rule).alias("rules"))
    )
    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["prefix"]))
    )
    pages_with_rules = parsed_pages.join(rules_by_host, "host", "left")
    return pages_with_rules.select(
        *parsed_pages.columns,
        best_rule["name"].alias("rule"),
        best_rule["verdict"].alias("verdict")
    )


def _compute_seed_mass(pages_with_rules: DataFrame) -> DataFrame:
    def build_seed(verdict: str) -> Column:
        mass = count_if(col("verdict") == verdict) / count("*")
        return struct(lit(verdict).alias("verdict"), mass.alias("mass"))

    seeds_by_host = pages_with_rules.groupBy("host").agg(
        array(build_seed(ALLOW), build_seed(BLOCK)).alias("shares")
    )
    return seeds_by_host.select("host", inline("shares")).filter(col("mass") > 0)


def _build_transitions(
    links: DataFrame, damping: float, staging: StagingArea
) -> DataFrame:
    """Compute the damped transition weight (`share`) from each `host` to each `receiver`, for trust and distrust."""
    forward_edges = links.select(lit(ALLOW), "source", "target")
    reverse_edges = links.select(lit(BLOCK), "target", "source")
    edges = forward_edges.union(reverse_edges).toDF("verdict", "host", "receiver")
    weights = staging.store(
        edges.groupBy("verdict", "host").agg((damping / count("*")).alias("share"))
    )
    return edges.join(weights, ["verdict", "host"])


def _propagate_mass(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one power series iteration. Map-side aggregation sums the mass for heavily linked hosts before the shuffle."""
    contribution = col("mass") * col("share")
    active_edges = state.filter(col("mass") > 0).join(transitions, ["verdict", "host"])
    combined = state.withColumn("mass", lit(0.0)).union(
        active_edges.select("verdict", "receiver", contribution, contribution)
    )
    return combined.groupBy("verdict", "host").agg(
        F.sum("mass").alias("mass"), F.sum("score").alias("score")
    )
