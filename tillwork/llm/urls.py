"""Filter URLs with explicit allow/block rules, falling back to mined association rules.

FP-growth mines frequent token itemsets from blocked examples. Each itemset is then counted over all
examples and kept if it meets the confidence threshold and none of its proper subsets do. An
inverted index keys each rule by its rarest token, so a URL is checked only against candidate rules.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.numbers import total
from tillwork.llm.frames import store
from tillwork.operators.joins import null_safe_join, repeat_rows, union_all
from tillwork.sources.scratch import releasing

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_MAX_FP_TREE_DEPTH = 12


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Return the host (ASCII-lowercased), path and query. All are empty if ``://`` is missing."""
    text = F.coalesce(url, F.lit(""))
    host, path, query = (
        F.regexp_extract(text, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path, query


def url_tokens(url: Column) -> Column:
    """Return distinct alphabetic tokens prefixed with their URL component, e.g. ``host:casino``."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    tokens = F.concat(
        *map(tokenize_component, ("host", "path", "query"), url_parts(url))
    )
    return F.sort_array(F.array_distinct(tokens))


def mine_block_rules(
    training_data: DataFrame,
    min_support: float = 0.01,
    min_count: int = 5,
    min_confidence: float = 0.95,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Mine token combinations to block from rows with a ``url`` and a boolean ``blocked`` label.

    Returns ``rule`` (sorted tokens), ``anchor`` (index key), ``support`` (number of matching
    blocked examples) and ``confidence``. Support must reach both ``min_count`` and the
    ``min_support`` fraction of all blocked examples. Null labels are ignored and duplicate rows are
    counted separately. The result is empty if there are no blocked examples.
    """
    with releasing() as retain:
        labeled = training_data.filter("blocked IS NOT NULL")
        examples = store(
            labeled.groupBy(url_tokens(F.col("url")).alias("tokens")).agg(
                F.count("*").alias("seen"), F.count_if("blocked").alias("support")
            )
        )
        blocked_count = examples.agg(total("support")).first()[0]
        min_support_count = max(1, min_count, math.ceil(min_support * blocked_count))
        is_confident = F.col("confidence") >= min_confidence

        def score_frequent_groups(matches: DataFrame, *keys: str) -> DataFrame:
            counts = matches.groupBy(*keys).agg(
                *(F.sum(c).alias(c) for c in ("seen", "support"))
            )
            scored = counts.withColumn("confidence", F.col("support") / F.col("seen"))
            return store(scored.filter(F.col("support") >= min_support_count))

        # Exclude tokens that meet the confidence threshold alone, as their supersets are redundant.
        tokens = score_frequent_groups(
            examples.withColumn("token", F.explode("tokens")), "token"
        )
        baskets = store(_build_baskets(examples, tokens.filter(~is_confident)))
        itemsets = _mine_frequent_itemsets(baskets, min_support_count, max_rule_tokens)
        itemsets = itemsets.union(tokens.select(F.array("token")))
        rule_tokens = null_safe_join(
            itemsets.withColumn("token", F.explode("rule")), tokens, ["token"]
        )
        rarest_token = F.min(F.struct("seen", "token"))["token"].alias("anchor")
        candidate_rules = store(rule_tokens.groupBy("rule").agg(rarest_token))

        confident_rules = score_frequent_groups(
            _join_matching_rules(examples, candidate_rules), "rule", "anchor"
        ).filter(is_confident)
        redundant = _join_matching_rules(
            confident_rules.selectExpr("rule AS tokens"), confident_rules
        ).filter("rule != tokens")
        rules = confident_rules.drop("seen").join(
            redundant.selectExpr("tokens AS rule"), "rule", "left_anti"
        )
        return retain(store(rules))


def match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each distinct matching ``url``.

    ``listed_rules`` has ``host``, ``path`` and ``verdict`` (allow or block); rows with nulls are
    ignored. A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule takes precedence, with ties resolved in favor of blocking.
    """
    listed_rules = listed_rules.selectExpr(
        "host AS domain", "path AS prefix", "verdict"
    ).dropna()
    max_domain_depth = (
        listed_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    host, path, _ = url_parts(F.col("url"))
    parsed = urls.select("url").distinct().withColumns({"host": host, "path": path})
    host_suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_domain_depth + 1))
    )
    domains = parsed.withColumn("domain", F.explode(F.array_distinct(host_suffixes)))
    matches = null_safe_join(domains, listed_rules, ["domain"]).filter(
        F.startswith("path", "prefix")
    )
    rule = F.concat("domain", "prefix")
    best_match = F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
        "best"
    )
    return (
        matches.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.verdict")
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching listed ``rule`` and ``verdict``.

    Listed rules take precedence. Otherwise, a URL is blocked if it matches a mined rule. All other
    URLs, including null and malformed ones, are allowed. ``mined_rule`` and ``confidence`` describe
    the matching mined rule with the highest confidence, with ties broken by support. Duplicate rows
    get the same verdict.
    """
    urls = pages.select("url").distinct().withColumn("tokens", url_tokens(F.col("url")))
    rule_priority = F.struct("confidence", "support", "rule").alias("mined")
    matches = [
        match_listed_rules(pages, listed_rules),
        _join_matching_rules(urls, mined_rules).select("url", rule_priority),
    ]
    max_exprs = (F.max(name).alias(name) for name in ("rule", "verdict", "mined"))
    best_matches = union_all(matches).groupBy("url").agg(*max_exprs)

    host, path, _ = url_parts(F.col("url"))
    mined_verdict = F.when(F.isnull("mined"), "allow").otherwise("block")
    return null_safe_join(
        pages.select("page_id", "url"), best_matches, ["url"], "left"
    ).select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        "rule",
        F.coalesce("verdict", mined_verdict).alias("verdict"),
        F.array_join("mined.rule", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _build_baskets(examples: DataFrame, tokens: DataFrame) -> DataFrame:
    """Restrict blocked examples to ``tokens`` and return sorted ``items`` with their support."""
    blocked_tokens = examples.filter("support > 0").select(
        F.xxhash64("tokens").alias("example"),
        "support",
        F.explode("tokens").alias("token"),
    )
    return (
        null_safe_join(blocked_tokens, tokens.select("token"), ["token"])
        .groupBy("example", "support")
        .agg(F.sort_array(F.collect_set("token")).alias("items"))
        .groupBy("items")
        .agg(F.sum("support").alias("support"))
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return candidate itemsets of up to ``max_size`` items in a ``rule`` column.

    The result includes every itemset found in at least ``min_count`` baskets, and some rarer ones.
    FP-growth has no size limit and would enumerate all subsets of a repeated long basket, so small
    subsets of long baskets are counted directly. A globally frequent itemset meets the relative
    support threshold in the long or the short baskets (Savasere et al., 1995), so none is missed.
    """
    is_long = F.size("items") > _MAX_FP_TREE_DEPTH
    support = F.col("support")
    total_count, long_count = baskets.agg(
        total(support), total(F.when(is_long, support))
    ).first()
    # Subtract 0.5 so that floating-point rounding cannot raise the effective count threshold.
    min_support = (min_count - 0.5) / max(total_count, min_count)

    subsets = baskets.filter(is_long).withColumn("rule", F.slice("items", 1, 0))
    subsets_by_size = []
    for _ in range(max_size):
        exploded = subsets.select("*", F.posexplode("items").alias("place", "item"))
        remaining_items = F.slice("items", F.col("place") + 2, F.size("items"))
        extended_rule = F.array_append("rule", F.col("item"))
        subsets = exploded.select(
            extended_rule.alias("rule"), remaining_items.alias("items"), "support"
        )
        subsets_by_size.append(subsets)
    subset_counts = (
        union_all(subsets_by_size).groupBy("rule").agg(F.sum(support).alias("support"))
    )
    itemsets = subset_counts.filter(support >= min_support * long_count).select("rule")

    if total_count > long_count:
        short_baskets = store(
            repeat_rows(baskets.filter(~is_long), "support", "copy").select("items")
        )
        fp_itemsets = FPGrowth(minSupport=min_support).fit(short_baskets).freqItemsets
        itemsets = itemsets.union(fp_itemsets.select(F.sort_array("items")))
    return itemsets.filter(F.size("rule") <= max_size)


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to all rules contained in its ``tokens``, using ``anchor`` as the join key."""
    exploded = df.withColumn("anchor", F.explode("tokens"))
    return null_safe_join(exploded, rules, ["anchor"]).filter(
        F.size(F.array_except("rule", "tokens")) == 0
    )
