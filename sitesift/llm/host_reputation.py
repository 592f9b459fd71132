"""Estimate each host's share of good pages by empirical Bayes over host, domain and suffix.

A host's share of good pages is drawn from a beta distribution around that of its registered
domain, a domain's around that of its suffix, and a suffix's around the global share.

1. Bottom-up, each level's variance is estimated from the data and child counts are summed. The
   counts are first discounted by that variance, so one very large host cannot dominate its domain.
2. Top-down, a child's prior is its parent's leave-one-out posterior (excluding the child's own
   pages), widened by the level's variance.
3. A host's own pages then update its prior to a beta posterior, whose quantile is the bound.

The implementation uses only built-in Spark expressions over one row per host.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    expr,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    when,
)

from sitesift.llm.url_filter import url_host
from sitesift.scaling import lookup_join, materialize

# Common second-level public suffixes under country-code TLDs, such as co.uk.
_COUNTRY_SUFFIX = r"\.(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}\z"
_IP_ADDRESS = r"^(?:[0-9.]+|\[.*\])\z"
_USER_OR_PORT = r"(?s)^.*@|\.?(?::[0-9]*)?\z"

# Grouping key for each level, from hosts upwards. A constant root is the parent of all suffixes.
_LEVELS = ("host", "domain", "suffix", "root")
# Prior strength as a pseudo-count of pages: minimum, maximum, and fallback for insufficient data.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1_000.0
_UNKNOWN_PRIOR = 2.0
# When estimating a level's variance, weights stay below 4x that of a node with this many pages.
_AMPLE_PAGES = 10


def score_hosts(
    outcomes: DataFrame,
    label: str = "good",
    quantile: float = 0.95,
    shared_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Score each host in ``outcomes.url`` from its pages' boolean or 0/1 ``label``.

    Returns one row per host with ``host, domain, suffix``; the page counts ``n_labelled`` and
    ``n_good``; ``prior_share``, the prior mean from related hosts; the posterior's ``alpha``,
    ``beta`` and mean ``good_share``; and ``bound``, the posterior's ``quantile``. With a high
    quantile, only hosts that are very likely bad get a low bound. With a low quantile, only hosts
    that are very likely good get a high bound. Each subdomain of ``shared_suffixes``, such as a
    blogging platform's domain, is treated as a separate domain.

    Rows with a null or invalid label are not counted, but their hosts are still scored from
    related hosts, so include unlabelled URLs too. Duplicate rows are each counted. URLs without a
    host, including nulls, are grouped under the empty host. If there are no labels, every share
    is 0.5. Empty input produces empty output. Other columns are ignored.
    """
    if not 0 < quantile < 1:
        raise ValueError(f"quantile must lie between 0 and 1, not {quantile}")
    outcome = col(label).try_cast("double")
    counts = outcomes.groupBy(url_host("url").alias("host")).agg(
        count_if(outcome.isin(0, 1)).alias("n"), count_if(outcome == 1).alias("good")
    )
    hosts = _with_priors(counts.withColumns(_ancestors(shared_suffixes)), _LEVELS)

    alpha = col("prior_n") * col("prior") + col("good")
    beta = col("prior_n") * (1 - col("prior")) + col("n") - col("good")
    return hosts.select(
        *_LEVELS[:-1],
        col("n").alias("n_labelled"),
        col("good").alias("n_good"),
        col("prior").alias("prior_share"),
        alpha.alias("alpha"),
        beta.alias("beta"),
        (alpha / (alpha + beta)).alias("good_share"),
    ).withColumn("bound", beta_quantile(col("alpha"), col("beta"), quantile))


def beta_quantile(alpha: Column, beta: Column, quantile: float) -> Column:
    """Compute a beta distribution quantile using Paulson's cube-root approximation (1942).

    Accurate to about 0.01. Shape parameters below 0.5, where that does not hold, are clamped to 0.5.
    """
    if quantile < 0.5:
        return 1 - beta_quantile(beta, alpha, 1 - quantile)
    z = NormalDist().inv_cdf(quantile)
    alpha = greatest(alpha, lit(0.5))
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    quad_coef = greatest((1 - b) ** 2 - z * z * b, lit(0.0))
    inverse_root = quad_coef / (
        (1 - a) * (1 - b) + z * sqrt(a * quad_coef + b * (1 - a) ** 2)
    )
    return alpha / (alpha + beta * inverse_root**3)


def _ancestors(shared_suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive ``domain``, ``suffix`` and ``root`` from ``host``. An IP address is its own domain."""
    hostname = regexp_replace("host", _USER_OR_PORT, "")
    shared_lengths = (
        when(hostname.endswith(f".{s}"), s.count(".") + 1) for s in shared_suffixes
    )
    n_suffix_labels = greatest(
        lit(1), when(hostname.rlike(_COUNTRY_SUFFIX), 2), *shared_lengths
    )

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    is_ip_address = hostname.rlike(_IP_ADDRESS)
    return {
        "domain": when(is_ip_address, hostname).otherwise(
            get_last_labels(n_suffix_labels + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(n_suffix_labels)),
        "root": lit(True),
    }


def _with_priors(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the prior mean ``prior`` and pseudo-count ``prior_n`` to one level's ``n, good``."""
    if not (parent_keys := list(levels[1:])):
        return nodes.withColumns({"prior": lit(0.5), "prior_n": lit(_UNKNOWN_PRIOR)})
    nodes = materialize(nodes)
    strength = _estimate_prior_strength(nodes, parent_keys)

    # Each child contributes an effective sample size of at most strength + 1 to its parent.
    discount = (strength + 1) / (strength + col("n"))
    child_n = discount * col("n")
    child_good = discount * col("good")
    parents = nodes.groupBy(parent_keys).agg(
        F.sum(child_n).alias("n"), F.sum(child_good).alias("good")
    )
    posteriors = _with_priors(parents, parent_keys).selectExpr(
        *parent_keys, "prior_n + n AS parent_n", "prior_n * prior + good AS parent_good"
    )
    leave_one_out_n = col("parent_n") - child_n
    return lookup_join(nodes, posteriors, parent_keys).select(
        *nodes.columns,
        ((col("parent_good") - child_good) / leave_one_out_n).alias("prior"),
        # Match the combined variance: variation between siblings plus uncertainty in the parent.
        (strength * leave_one_out_n / (strength + leave_one_out_n + 1)).alias(
            "prior_n"
        ),
    )


def _estimate_prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate ``alpha + beta`` for the distribution of sibling shares by the method of moments.

    In a beta-binomial model, this is the within-node variance divided by the between-node
    variance of the true shares, i.e. the part not explained by sampling noise (Kleinman, 1973).
    """
    weighted = nodes.where("n > 0").selectExpr(
        *parent_keys, "n", "good / n AS share", f"pow(n / (n + {_AMPLE_PAGES}), 2) AS w"
    )
    sibling_stats = weighted.groupBy(*parent_keys).agg(
        expr("sum(w * share * (1 - share)) AS within"),
        expr("sum(w - w / n) AS within_weight"),
        expr("sum(w * share * share) - pow(sum(w * share), 2) / sum(w) AS between"),
        expr("sum(w) - sum(w * w) / sum(w) AS between_weight"),
        expr("sum(w / n) - sum(w * w / n) / sum(w) AS chance_weight"),
    )
    # Round so that floating-point error in the sums is not mistaken for a real difference.
    totals = sibling_stats.drop(*parent_keys).groupBy().sum().first()
    within, within_weight, between, between_weight, sampling_weight = (
        round(x or 0, 9) for x in totals
    )
    if not (within_weight and between_weight):
        return _UNKNOWN_PRIOR
    within_variance = within / within_weight
    between_variance = (between - within_variance * sampling_weight) / between_weight
    if between_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(within_variance / between_variance, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )
