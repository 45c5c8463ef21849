"""Filter pages by URL, applying explicit allow/block rules first and then host reputation.

A host's share of bad pages is shrunk towards that of its registered domain, the domain's towards
its suffix's, and the suffix's towards the global share. Each step is a beta-binomial update whose
prior strength is estimated from the variance between the groups at that level. Priors are
leave-one-out: they exclude the group's own pages, so each page is counted once. As a result, two bad
pages are not enough to block a host, even if it is the only one in its domain, while a new host
under a bad domain starts with a high prior.

All logic uses Spark SQL expressions; no Python runs on the executors.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from reelwright.operators.skew import skew_join
from reelwright.session import create_small_df, materialize

HOST_LEVELS = ["suffix", "domain", "site"]
# Bounds on the prior strength, as a pseudo-count of pages.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0
FULL_WEIGHT_PAGES = 50
# Minimum of the gamma function over the positive reals.
MIN_GAMMA = 0.8856
# Labels that form a public suffix together with a two-letter country code, as in co.uk.
COUNTRY_SECOND_LEVELS = [
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "ne",
    "net",
    "or",
    "org",
]
# Words that are typical of gambling, pornography and junk advertising.
SPAM_TERMS = [
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
]


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_bad_share: float = 0.5,
    z: float = 1.645,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict, bad_share and bad_share_bound.

    ``rules`` may be a DataFrame of any size with the fields of ``UrlRule``. The longest matching rule
    applies, and block takes precedence on ties. If no rule matches, a page is blocked when the lower
    bound of its host's posterior share of bad pages, at z-score ``-z``, exceeds ``max_bad_share``.
    ``outcomes`` holds labelled pages as (url, is_bad); null labels are ignored, and duplicate rows
    are each counted. If there are no labels, nothing is blocked by reputation.
    See ``host_reputation`` for ``public_suffixes``.

    The host is the text from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    A URL that is null or lacks ``://`` gets an empty host and path, and is classified under that empty host.
    IDs may be null or duplicated, other columns are ignored, and empty input gives empty output.
    """
    parsed_urls = pages.select(
        "page_id", _host("url").alias("host"), _url_part("url", 2).alias("path")
    )
    reputation = host_reputation(
        parsed_urls.select("host"), outcomes, z, public_suffixes
    ).drop(*HOST_LEVELS)
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    if not isinstance(rules, DataFrame):
        rules = create_small_df(
            pages.sparkSession,
            map(UrlRule._asdict, rules),
            "verdict STRING, host STRING, path STRING",
        )
    urls_with_rules = skew_join(
        parsed_urls, _match_longest_rule(parsed_urls, rules), ["host", "path"], "left"
    )
    return (
        skew_join(urls_with_rules, reputation, "host")
        .withColumn("verdict", coalesce("fitting.verdict", reputation_verdict))
        .select(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            "verdict",
            "bad_share",
            "bad_share_bound",
        )
    )


def host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    z: float = 1.645,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct ``host`` in either input with its levels, posterior ``bad_share`` and lower bound.

    By default, the suffix is the last label or a form like ``co.uk``. ``public_suffixes`` adds entries
    in Public Suffix List notation, such as ``github.io``, ``*.ck`` or ``!www.ck``, so that the
    tenants of a hosting service are treated as separate domains.
    """
    labelled = outcomes.select(
        _host("url").alias("host"), col("is_bad").cast("boolean")
    )
    counts = (
        labelled.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(count("is_bad").alias("pages"), count_if("is_bad").alias("bad"))
    )
    counts = materialize(_with_host_levels(counts, public_suffixes))
    total_pages, total_bad = counts.agg(F.sum("pages"), F.sum("bad")).first()

    # The root of the hierarchy covers all pages and uses a uniform prior.
    root = {
        "pages": total_pages or 0,
        "bad": total_bad or 0,
        "prior": 0.5,
        "strength": 2.0,
    }
    posterior = None
    for depth in range(1, len(HOST_LEVELS) + 1):
        groups = counts.groupBy(*HOST_LEVELS[:depth]).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        if posterior is None:
            groups = groups.withColumn(
                "parent", struct(*[lit(root[name]).alias(name) for name in root])
            )
        else:
            parent_keys = HOST_LEVELS[: depth - 1]
            groups = skew_join(
                groups,
                posterior.select(*parent_keys, struct(*root).alias("parent")),
                parent_keys,
            )
        posterior = _apply_shrinkage(materialize(_with_prior(groups)))
    site_scores = with_beta_bound(posterior, z).select(
        *HOST_LEVELS, "bad_share", "bad_share_bound"
    )
    return skew_join(counts.select("host", *HOST_LEVELS), site_scores, HOST_LEVELS)


def with_beta_bound(posteriors: DataFrame, z: float) -> DataFrame:
    """Add ``bad_share_bound``, the quantile of each beta posterior at z-score ``-z``.

    A posterior is defined by its mean, ``bad_share``, and the sum of its shape parameters, ``evidence``.
    Spark SQL has no beta quantile function, so this uses Paulson's approximation (1942), which treats the
    cube roots of the gamma variables in the odds as normal and has an error below 0.02. It breaks down
    when a shape parameter is near 0. The good-page count is therefore clamped to at least 0.5, which can
    only lower the bound, and when the bad-page count is below 1, the power law of the lower tail provides a floor.
    """
    alpha = expr("bad_share * evidence")
    beta = expr("greatest((1 - bad_share) * evidence, 0.5D)")
    p = col("bad_variance")
    q = col("good_variance")
    margin = z * sqrt(q * (1 - p) ** 2 + p * (1 - q) ** 2 - z**2 * p * q)
    cube_root = when(
        1 - p > z * sqrt(p), ((1 - p) ** 2 - z**2 * p) / ((1 - p) * (1 - q) + margin)
    ).otherwise(0)
    tail_odds = when(
        alpha < 1, (MIN_GAMMA * NormalDist().cdf(-z)) ** (1 / alpha) / beta
    )
    return (
        posteriors.withColumns(
            {"bad_variance": 1 / (9 * alpha), "good_variance": 1 / (9 * beta)}
        )
        .withColumn("odds", greatest(alpha / beta * cube_root**3, tail_odds))
        .withColumn("bad_share_bound", expr("odds / (1 + odds)"))
        .drop("bad_variance", "good_variance", "odds")
    )


def label_pages(
    pages: DataFrame,
    min_chars: int = 200,
    max_symbol_share: float = 0.05,
    spam_terms: Sequence[str] = SPAM_TERMS,
    min_spam_terms: int = 3,
) -> DataFrame:
    """Generate weak labels (url, is_bad) for an unlabelled crawl of (url, html).

    A page is bad if its visible text is too short, has too many symbols, or contains at least ``min_spam_terms``
    distinct spam terms as whole words. The URL is not used, so a host's name cannot affect its labels.
    A page with null html gets a null label.
    """
    # An unclosed script, style or comment matches to the end of the input, so no part of the page is scanned twice.
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,8};"
    visible_text = pages.select(
        "url", regexp_replace("html", markup_pattern, "").alias("visible")
    )
    symbol_count = regexp_count("visible", lit("[#*$%&|<>!]"))
    is_low_quality = (length("visible") < min_chars) | (
        symbol_count > max_symbol_share * length("visible")
    )
    terms = array(*map(lit, spam_terms)).cast("array<string>")
    is_spam = (
        size(array_intersect(split(lower("visible"), r"\P{L}+"), terms))
        >= min_spam_terms
    )
    return visible_text.select("url", (is_low_quality | is_spam).alias("is_bad"))


def _url_part(url: str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group_index)


def _host(url: str) -> Column:
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct (host, path) that matches a rule, with the longest match and its verdict in ``fitting``.

    Both joins are equi-joins. The first joins on host suffixes to find the path lengths that have
    rules, and the second joins on the path prefixes of those lengths to find the rules themselves.
    """
    rules = rules.selectExpr("host AS rule_host", "path AS rule_path", "verdict")
    lengths = rules.selectExpr("rule_host", "length(rule_path) AS reach").distinct()
    max_labels = rules.selectExpr("max(size(split(rule_host, '[.]')))").first()[0] or 1
    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    candidates = skew_join(
        urls.selectExpr("host", "path", f"explode({suffixes}) AS rule_host"),
        lengths,
        "rule_host",
    )
    matches = skew_join(
        candidates.withColumn("rule_path", left("path", "reach")),
        rules,
        ["rule_host", "rule_path"],
    )
    precedence = "struct(length(rule_host || rule_path), verdict, rule_host || rule_path AS rule)"
    return matches.groupBy("host", "path").agg(expr(f"max({precedence}) AS fitting"))


def _with_host_levels(hosts: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without user info, port or trailing dot) and its registered ``domain`` and ``suffix``.

    An IP address is its own domain and has an empty suffix.
    """
    is_ip_address = col("site").rlike(r"^[0-9.]+$|^\[")
    domain = expr("substring_index(site, '.', -labels - 1)")
    suffix = expr("substring_index(site, '.', -labels)")
    return (
        hosts.withColumn(
            "site",
            regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""),
        )
        .withColumn("labels", _count_suffix_labels(public_suffixes))
        .withColumn("domain", when(is_ip_address, col("site")).otherwise(domain))
        .withColumn("suffix", when(is_ip_address, "").otherwise(suffix))
        .drop("labels")
    )


def _count_suffix_labels(entries: Sequence[str]) -> Column:
    """Count the labels in the public suffix of ``site``. Exception entries take precedence, then the longest match."""

    def match_entries(prefix: str, label_offset: int) -> list[Column]:
        names_by_label_count = defaultdict(list)
        for entry in entries:
            name = entry.lstrip("!*.")
            if entry == prefix + name:
                names_by_label_count[name.count(".") + 1].append(name)
        return [
            when(
                substring_index("site", ".", -label_count).isin(names),
                label_count + label_offset,
            )
            for label_count, names in names_by_label_count.items()
        ]

    has_country_sld = col("site").rlike(
        rf"(?:^|\.)(?:{'|'.join(COUNTRY_SECOND_LEVELS)})\.[a-z]{{2}}\z"
    )
    longest_match = greatest(
        lit(1), when(has_country_sld, 2), *match_entries("", 0), *match_entries("*.", 1)
    )
    return coalesce(*match_entries("!", -1), longest_match)


def _with_prior(groups: DataFrame) -> DataFrame:
    """Replace ``parent`` with its leave-one-out bad share, ``prior``, and the effective sample size, ``support``."""
    return (
        groups.withColumn("support", expr("parent.pages - pages + parent.strength"))
        .withColumn(
            "prior",
            expr("(parent.bad - bad + parent.prior * parent.strength) / support"),
        )
        .drop("parent")
    )


def _apply_shrinkage(groups: DataFrame) -> DataFrame:
    """Update each group's ``prior`` with its own pages, adding the posterior ``bad_share`` and its ``evidence``.

    Prior strength is estimated by the method of moments: squared residuals exceed the binomial variance
    because of uncertainty in the prior itself and the intraclass correlation of pages within a group.
    Groups are weighted by page count up to a cap, so that neither noisy small groups nor very large ones dominate.
    """
    weight = expr(f"least(pages - 1, {FULL_WEIGHT_PAGES})")
    variance = expr("prior * (1 - prior)")
    uncertainty = expr("1 / (support + 1)")
    max_excess = variance * expr("1 - 1 / pages")
    excess = (
        expr("pow(bad / pages - prior, 2)")
        - variance / col("pages")
        - max_excess * uncertainty
    )
    estimator = try_divide(
        F.sum(weight * excess), F.sum(weight * max_excess * (1 - uncertainty))
    )
    (estimate,) = groups.filter("pages > 1").agg(estimator).first()
    rho = 1.0 if estimate is None else max(estimate, 1 / (MAX_STRENGTH + 1))
    return (
        groups.withColumn(
            "strength",
            greatest(
                1 / (uncertainty + (1 - uncertainty) * rho) - 1, lit(MIN_STRENGTH)
            ),
        )
        .withColumn("evidence", expr("pages + strength"))
        .withColumn("bad_share", expr("(bad + prior * strength) / evidence"))
    )
