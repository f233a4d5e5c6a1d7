"""Classify URLs with curated site rules and association rules mined from labelled URLs, using only Spark expressions.

A URL's *host* is the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased.
Its *path* runs from there up to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    forall,
    get,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from paywarden.llm.lookups import materialize_lookup
from paywarden.session import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that usually indicate adult, gambling, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class SiteRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that prefers the longest rule, then the longer host, then a block verdict."""
        return len(self.host + self.path), len(self.host), self.verdict == BLOCK


def apply_site_rules(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the best matching ``rule`` and its ``verdict`` (null if no match)."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=SiteRule.precedence, reverse=True)
    ]
    return (
        pages.select(
            "page_id",
            translate(
                regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
            ).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
        .withColumn(
            "fit",
            coalesce(
                *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
            ),
        )
        .select("page_id", "host", "path", "fit.*")
    )


def generate_weak_labels(
    pages: DataFrame,
    rules: Sequence[SiteRule],
    unwanted_words: Sequence[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl, returning ``host``, ``path`` and ``verdict`` for each page.

    A matching site rule sets the verdict. Otherwise, the page is blocked if its host contains an unwanted word.
    Rule mining then finds tokens that co-occur with these labels and generalize to unlisted sites.

    An unwanted host that a site rule allows gets a null verdict. The rule already exempts that page, and counting
    it as allowed would lower the confidence of the host's words for all non-exempt pages.
    """
    is_unwanted = arrays_overlap(
        _words("host"), lit(list(unwanted_words)).cast("array<string>")
    )
    is_exempt = is_unwanted & col("verdict").eqNullSafe(ALLOW)
    verdict = when(
        ~is_exempt, coalesce("verdict", when(is_unwanted, BLOCK).otherwise(ALLOW))
    )
    return apply_site_rules(pages, rules).select(
        "host", "path", verdict.alias("verdict")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    max_tokens: int = 3,
    max_basket_size: int = 12,
) -> DataFrame:
    """Use FP-growth to mine token itemsets that predict a block, given ``host``, ``path`` and ``verdict`` columns.

    Each rule has ``tokens`` (up to ``max_tokens``), ``urls`` (the number of matching blocked URLs, at least
    ``min_urls`` and at least ``min_support`` of all URLs), ``confidence``, and ``index_token`` (its rarest token).
    A rule is pruned if removing one token gives a rule with equal or higher confidence. Rows that are neither allowed
    nor blocked are ignored.

    FP-growth enumerates every subset of a frequent basket, so URLs with more than ``max_basket_size`` tokens are
    split into smaller, overlapping baskets, and exact counts are restored afterwards. The result does not depend on
    ``max_basket_size``.
    """
    if not 1 <= max_tokens <= max_basket_size:
        raise ValueError(
            "A rule needs a token, and a basket must hold the longest rule"
        )
    urls_df = materialize(
        labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK)).select(
            monotonically_increasing_id().alias("url"),
            _tokenize_url().alias("tokens"),
            (col("verdict") == BLOCK).alias("blocked"),
        )
    )
    is_long = size("tokens") > max_basket_size
    n_urls, n_long_blocked = urls_df.agg(
        count("*"), count_if(is_long & col("blocked"))
    ).first()
    min_count = max(min_urls, math.ceil(min_support * n_urls), 1)
    # A frequent itemset occurs in at least ``min_short_count`` short URLs,
    # or in more than ``min_count - min_short_count`` long URLs.
    min_short_count = max(min_count - n_long_blocked, math.ceil(min_count / 2))
    frequent_tokens_df = _find_frequent_tokens(urls_df, min_count, is_long)
    long_urls_df = _reduce_to_frequent(
        urls_df.filter(is_long), frequent_tokens_df, min_count - min_short_count + 1
    )
    covering_baskets_df = materialize(
        _build_covering_baskets(long_urls_df, max_tokens, max_basket_size // max_tokens)
    )
    itemsets_df = _mine_frequent_itemsets(
        urls_df.filter(~is_long).drop("url").union(covering_baskets_df),
        min_short_count,
        max_tokens,
    )
    rules_df = materialize(
        _correct_support_counts(itemsets_df, long_urls_df, covering_baskets_df)
        .select("tokens", "urls", try_divide("urls", "total").alias("confidence"))
        .filter((col("urls") >= min_count) & (col("confidence") >= min_confidence))
    )
    return _expand_equivalent_tokens(
        _prune_redundant_rules(rules_df), frequent_tokens_df, max_tokens
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Assign a ``verdict`` to each page's ``url``.

    Site rules take precedence. Otherwise, a URL is blocked if a mined rule matches and allowed if none does.

    Returns the columns of :func:`apply_site_rules`, plus the deciding ``mined_rule`` and its ``confidence``.
    Each URL is checked only against candidates from an inverted index keyed by each rule's rarest token. If several
    rules match, the one with the highest confidence is reported, with ties broken by support.

    Every row is classified, including duplicates, very long URLs and null ids. A null or empty URL is allowed. Other
    columns are ignored, and empty input produces an empty result.
    """
    sites_df = apply_site_rules(pages, site_rules).withColumn(
        "url_hash", xxhash64("host", "path")
    )
    candidates_df = materialize(
        sites_df.filter(col("rule").isNull())
        .select("url_hash", explode(_tokenize_url()).alias("index_token"))
        .join(materialize_lookup(mined_rules), "index_token")
        .groupBy("url_hash")
        .agg(collect_set(struct("confidence", "urls", "tokens")).alias("candidates"))
    )
    matching_rules = F.filter(
        "candidates",
        lambda rule: size(array_except(rule["tokens"], _tokenize_url())) == 0,
    )
    return (
        sites_df.join(candidates_df, "url_hash", "left")
        .withColumn("best", array_max(matching_rules))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce(
                "verdict", when(col("best").isNull(), ALLOW).otherwise(BLOCK)
            ).alias("verdict"),
            array_join("best.tokens", " ").alias("mined_rule"),
            "best.confidence",
        )
    )


def _find_frequent_tokens(
    urls_df: DataFrame, min_count: int, is_long: Column
) -> DataFrame:
    """Find the tokens that occur in at least ``min_count`` blocked URLs.

    Returns each ``token`` with its ``total`` and ``long_blocked`` URL counts and an ``always_blocked`` flag. Tokens
    that occur in exactly the same URLs are equivalent, and ``first_twin`` is their canonical token.
    """
    token_counts_df = (
        urls_df.select(
            "url", "blocked", is_long.alias("long"), explode("tokens").alias("token")
        )
        .groupBy("token")
        .agg(
            count("*").alias("total"),
            count_if("blocked").alias("urls"),
            count_if(col("blocked") & col("long")).alias("long_blocked"),
            bit_xor(xxhash64("url")).alias("holders"),
        )
        .filter(col("urls") >= min_count)
    )
    canonical_token = (
        F.min("token").over(Window.partitionBy("holders", "total")).alias("first_twin")
    )
    always_blocked = (col("urls") == col("total")).alias("always_blocked")
    return materialize(
        token_counts_df.select(
            "token", "total", "long_blocked", always_blocked, canonical_token
        )
    )


def _reduce_to_frequent(
    long_urls_df: DataFrame, frequent_tokens_df: DataFrame, min_long_count: int
) -> DataFrame:
    """Reduce each URL's ``tokens`` to its frequent, canonical tokens.

    Tokens in at least ``min_long_count`` long blocked URLs are also listed in ``decisive`` if always blocked (adding
    tokens cannot raise their confidence), or in ``combinable`` otherwise.
    """
    is_common = col("long_blocked") >= min_long_count
    always_blocked = col("always_blocked")
    filters = {
        "tokens": lit(True),
        "decisive": is_common & always_blocked,
        "combinable": is_common & ~always_blocked,
    }
    return materialize(
        long_urls_df.select("url", "blocked", explode("tokens").alias("token"))
        .join(frequent_tokens_df.filter(col("token") == col("first_twin")), "token")
        .groupBy("url", "blocked")
        .agg(
            *(
                sort_array(collect_list(when(condition, col("token")))).alias(name)
                for name, condition in filters.items()
            )
        )
    )


def _build_covering_baskets(
    long_urls_df: DataFrame, max_tokens: int, chunk_size: int
) -> DataFrame:
    """Build baskets so that any ``max_tokens`` combinable tokens of a URL co-occur in at least one basket.

    The tokens are split into chunks, and each combination of ``max_tokens`` chunks forms a basket.
    """
    n_chunks = greatest(
        ceil(size("combinable") / chunk_size).cast("int"), lit(max_tokens)
    )
    baskets_df = long_urls_df.withColumns(
        {"run": lit(-1), "tokens": array().cast("array<string>")}
    )
    for remaining in range(max_tokens, 0, -1):
        baskets_df = baskets_df.withColumn(
            "run", explode(sequence(col("run") + 1, n_chunks - remaining))
        )
        chunk = F.slice("combinable", col("run") * chunk_size + 1, chunk_size)
        baskets_df = baskets_df.withColumn("tokens", concat("tokens", chunk))
    singletons_df = long_urls_df.withColumn("token", explode("decisive")).select(
        array("token"), "blocked"
    )
    return baskets_df.select("tokens", "blocked").union(singletons_df)


def _mine_frequent_itemsets(
    baskets_df: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Mine the itemsets (``tokens``) that occur in at least ``min_count`` blocked baskets.

    ``urls`` is an itemset's count in blocked baskets, and ``total`` is its count in all baskets.
    """
    items = when(col("blocked"), array_append("tokens", BLOCK)).otherwise(col("tokens"))
    itemsets_df = materialize(
        FPGrowth(minSupport=min((min_count - 0.5) / max(baskets_df.count(), 1), 1.0))
        .fit(baskets_df.select(items.alias("items")))
        .freqItemsets.select(
            sort_array(array_remove("items", BLOCK)).alias("tokens"),
            get(array_remove("items", BLOCK), 0).alias("index_token"),
            array_contains("items", BLOCK).alias("blocked"),
            "freq",
        )
        .filter(size("tokens").between(1, max_tokens) & (col("freq") >= min_count))
    )
    totals_df = itemsets_df.filter(~col("blocked")).select(
        "tokens", col("freq").alias("total")
    )
    return (
        itemsets_df.filter("blocked")
        .select("tokens", "index_token", col("freq").alias("urls"))
        .join(totals_df, "tokens")
    )


def _correct_support_counts(
    itemsets_df: DataFrame, long_urls_df: DataFrame, covering_baskets_df: DataFrame
) -> DataFrame:
    """Correct ``urls`` and ``total`` by subtracting the covering baskets and adding the original long URLs."""
    adjustments_df = (
        long_urls_df.select(
            col("tokens").alias("held"), "blocked", lit(1).alias("change")
        )
        .union(covering_baskets_df.withColumn("change", lit(-1)))
        .groupBy("held", "blocked")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
        .withColumn("index_token", explode("held"))
        .join(itemsets_df.select("tokens", "index_token"), "index_token")
        .filter(forall("tokens", lambda token: array_contains("held", token)))
        .select("tokens", when(col("blocked"), col("change")), "change")
    )
    counts_df = itemsets_df.select("tokens", "urls", "total").union(adjustments_df)
    return counts_df.groupBy("tokens").agg(
        F.sum("urls").alias("urls"), F.sum("total").alias("total")
    )


def _prune_redundant_rules(rules_df: DataFrame) -> DataFrame:
    """Keep the rules whose confidence exceeds that of every sub-rule with one token removed."""
    subrules_df = rules_df.select(
        col("tokens").alias("rest"), col("confidence").alias("simpler")
    )
    return (
        rules_df.withColumn("token", explode("tokens"))
        .withColumn("rest", array_remove("tokens", col("token")))
        .join(subrules_df, "rest", "left")
        .groupBy(*rules_df.columns)
        .agg(F.max("simpler").alias("simpler"))
        .filter(coalesce("simpler", lit(0.0)) < col("confidence"))
        .drop("simpler")
    )


def _expand_equivalent_tokens(
    rules_df: DataFrame, frequent_tokens_df: DataFrame, max_tokens: int
) -> DataFrame:
    """Expand rules over canonical tokens into every combination of equivalent tokens.

    The rarest token of each expanded rule becomes its ``index_token``.
    """
    for i in range(max_tokens):
        equivalents_df = frequent_tokens_df.select(
            "first_twin", struct("total", "token").alias(f"twin_{i}")
        )
        rules_df = rules_df.withColumn("first_twin", get("tokens", i)).join(
            equivalents_df, "first_twin", "left"
        )
    return (
        rules_df.withColumn(
            "twins", array_compact(array(*(f"twin_{i}" for i in range(max_tokens))))
        )
        .filter(size("twins") == size("tokens"))
        .select(
            sort_array("twins.token").alias("tokens"),
            "urls",
            "confidence",
            array_min("twins")["token"].alias("index_token"),
        )
    )


def _words(column_name: str) -> Column:
    return regexp_extract_all(lower(column_name), lit(r"[\p{L}\p{N}]+"), 0)


def _tokenize_url() -> Column:
    """Return the distinct host and path tokens, such as ``host:example`` and ``path:de``."""
    host_tokens = transform(_words("host"), lambda word: concat(lit("host:"), word))
    path_tokens = transform(_words("path"), lambda word: concat(lit("path:"), word))
    return array_distinct(concat(host_tokens, path_tokens))
