"""URL filtering with an allow/block list and association rules mined from labelled URLs.

Listed rules take precedence. For unmatched URLs, FP-growth mines itemsets of host and path tokens that are
associated with a verdict, and an inverted index from tokens to rules finds the itemsets each URL contains.
Only DataFrame operations are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    startswith,
    struct,
    transform,
    translate,
    try_divide,
)

from fleetgauge.functions.columns import explode_structs
from fleetgauge.operators.joins import join_small_table, salted_join
from fleetgauge.runtime import materialize

ALLOW, BLOCK = "allow", "block"
ADDRESS = ["host", "path"]
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# DNS limit on labels per domain name; longer suffixes cannot match a listed host.
MAX_DOMAIN_LABELS = 127


def create_listed_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (``verdict``, ``host``, ``path``). Read long lists from a table."""
    structs = [struct(*map(lit, rule)) for rule in rules]
    return spark.range(1).select(
        explode_structs(structs, "verdict string, host string, path string")
    )


def apply_listed_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, plus the matching ``rule`` and its ``verdict``.

    A rule matches its host and all subdomains, by path prefix. The longest rule wins, and ties resolve to
    block. ``rule`` and ``verdict`` are null if no rule matches. See ``classify_urls`` for edge cases.
    """
    return _join_address_results(
        pages, _resolve_listed_verdicts(_distinct_addresses(pages), rules)
    )


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
    tree_depth: int = 12,
) -> DataFrame:
    """Mine rules (``tokens``, ``verdict``, ``confidence``, ``support``) from rows with a ``url`` and a ``verdict``.

    A rule combines up to ``max_rule_tokens`` tokens from anywhere in a URL, and is pruned unless its confidence
    exceeds that of its parent rules (one token fewer). Rows whose verdict is neither allow nor block are ignored;
    if none remain, the result is empty. Duplicate rows are each counted.

    FP-growth would enumerate all 2**n itemsets of a frequent URL with n tokens, so candidates for URLs with more
    than ``tree_depth`` tokens are generated separately. A globally frequent itemset is frequent in at least one
    of the two partitions (Savasere et al., 1995), and every candidate is counted over all URLs, so
    ``tree_depth`` never changes the result.
    """
    parsed = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict", *_address_columns()
    )
    tokenized = parsed.select("verdict", _tokens().alias("has"))
    examples = materialize(tokenized.withColumn("is_long", size("has") > tree_depth))
    baskets = examples.groupBy(examples.columns).agg(count("*").alias("urls"))
    baskets = materialize(baskets.withColumn("basket", monotonically_increasing_id()))

    # Relax the threshold slightly so that rounding cannot drop an itemset with exactly the minimum support.
    relaxed_support = min_support * (1 - 1e-9)
    itemsets = _mine_frequent_itemsets(
        examples.filter(~col("is_long")), relaxed_support
    )
    itemsets = itemsets.union(
        _mine_long_url_itemsets(baskets, relaxed_support, max_rule_tokens)
    )
    candidates = materialize(
        itemsets.filter(size("tokens").between(1, max_rule_tokens)).distinct()
    )

    match_counts = (
        _match_rules(baskets, candidates)
        .groupBy("tokens", "verdict")
        .agg(F.sum("urls").alias("urls"))
    )
    rules = match_counts.select(
        "tokens",
        "verdict",
        (col("urls") / F.sum("urls").over(Window.partitionBy("tokens"))).alias(
            "confidence"
        ),
        try_divide("urls", lit(_url_count(baskets))).alias("support"),
    )
    strong_rules = rules.filter(
        (col("confidence") >= min_confidence) & (col("support") >= min_support)
    )
    return materialize(_drop_redundant_rules(materialize(strong_rules)))


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Assign a verdict to every page, extending ``apply_listed_rules`` with mined rules and a default.

    If no listed rule matches, the highest-confidence mined rule applies, with ties broken by support and then in
    favour of block. It is returned as ``mined_rule`` with its ``confidence``. If none matches, ``default`` applies.

    A URL that is null or has no ``://`` gets an empty host and path. URLs are never truncated. Each input row,
    including duplicates, is returned once. Input columns are kept unless an output column has the same name.
    """
    addresses = _distinct_addresses(pages)
    is_unlisted = col("rule").isNull()
    listed_verdicts = materialize(
        addresses.join(
            _resolve_listed_verdicts(addresses, listed_rules), ADDRESS, "left"
        )
    )
    mined_verdicts = _resolve_mined_verdicts(
        listed_verdicts.filter(is_unlisted).select(ADDRESS), mined_rules
    )
    results = listed_verdicts.join(mined_verdicts, ADDRESS, "left")
    verdict = coalesce("verdict", "mined_verdict", lit(default))
    return _join_address_results(
        pages, results.withColumn("verdict", verdict).drop("mined_verdict")
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _address_columns() -> list[Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [_lower_ascii(host).alias("host"), path.alias("path")]


def _distinct_addresses(pages: DataFrame) -> DataFrame:
    return pages.select(_address_columns()).distinct()


def _tokens() -> Column:
    """Return the distinct host tokens, right to left, followed by the path tokens. Digits are excluded."""

    def tokenize(column: str) -> Column:
        words = regexp_extract_all(lower(column), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{column}:"), word))

    return array_distinct(concat(reverse(tokenize("host")), tokenize("path")))


def _join_address_results(pages: DataFrame, results: DataFrame) -> DataFrame:
    rows = pages.drop(*results.columns).select(
        struct("*").alias("row"), *_address_columns()
    )
    return salted_join(rows, results, ADDRESS, "left", spread_by="row.url").select(
        "row.*", *results.columns
    )


def _resolve_listed_verdicts(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _lower_ascii("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    labels = split("host", r"\.")
    depths = sequence(lit(1), least(size(labels), lit(MAX_DOMAIN_LABELS)))
    domains = transform(
        depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
    )
    exploded = addresses.withColumn("domain", explode(domains))
    matches = join_small_table(
        exploded, valid_rules, ["domain"], "inner", "path"
    ).filter(startswith("path", "prefix"))
    rule = concat("domain", "prefix")
    best = F.max(struct(length(rule).alias("length"), "verdict", rule.alias("rule")))
    return matches.groupBy(ADDRESS).agg(
        best["rule"].alias("rule"), best["verdict"].alias("verdict")
    )


def _url_count(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("urls")).first()[0] or 0


def _mine_frequent_itemsets(examples: DataFrame, min_support: float) -> DataFrame:
    """Run FP-growth and return the sorted ``tokens`` of each frequent itemset that includes a verdict."""
    verdicts = lit([ALLOW, BLOCK])
    transactions = examples.select(array_append("has", col("verdict")).alias("items"))
    itemsets = FPGrowth(minSupport=min_support).fit(transactions).freqItemsets
    tokens = array_sort(array_except("items", verdicts))
    return itemsets.filter(arrays_overlap("items", verdicts)).select(
        tokens.alias("tokens")
    )


def _mine_long_url_itemsets(
    baskets: DataFrame, min_support: float, max_rule_tokens: int
) -> DataFrame:
    """Return the sorted ``tokens`` of each candidate itemset that is frequent among long URLs.

    Tokens that are infrequent, or that occur with only one verdict, are excluded from multi-token itemsets.
    """
    items = baskets.select(
        "basket", "verdict", "urls", "is_long", explode("has").alias("token")
    )
    is_frequent = F.sum("urls") >= min_support * _url_count(baskets)
    tokens = items.groupBy("token").agg(
        (is_frequent & (F.min("verdict") < F.max("verdict"))).alias("combines")
    )
    long_url_items = items.filter("is_long")
    eligible = join_small_table(
        long_url_items,
        tokens.filter("combines"),
        ["token"],
        "left_semi",
        spread_by="basket",
    )
    itemsets = eligible.groupBy("basket", "urls").agg(
        collect_list("token").alias("has")
    )
    itemsets = itemsets.withColumn("token", explode("has")).withColumn(
        "tokens", array("token")
    )
    candidates = long_url_items.select(array("token").alias("tokens"), "urls")
    for _ in range(1, max_rule_tokens):
        extensions = F.filter("has", lambda token: token > element_at("tokens", -1))
        itemsets = itemsets.withColumn("token", explode(extensions))
        itemsets = itemsets.withColumn("tokens", array_append("tokens", col("token")))
        candidates = candidates.union(itemsets.select("tokens", "urls"))
    counts = candidates.groupBy("tokens").agg(F.sum("urls").alias("urls"))
    return counts.filter(
        col("urls") >= min_support * _url_count(baskets.filter("is_long"))
    ).select("tokens")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    parent_tokens = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    )
    parents = rules.select(
        col("tokens").alias("shorter"), "verdict", col("confidence").alias("inherited")
    )
    with_parents = rules.withColumn("shorter", parent_tokens).join(
        parents, ["shorter", "verdict"]
    )
    redundant = with_parents.filter(col("confidence") <= col("inherited")).select(
        "tokens", "verdict"
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def _build_inverted_index(rules: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token`` across rules. One is enough, since a match requires all its tokens."""
    postings = rules.withColumn("token", explode("tokens"))
    with_counts = postings.join(postings.groupBy("token").count(), "token")
    return with_counts.groupBy(rules.columns).agg(
        F.min(struct("count", "token"))["token"].alias("token")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose ``tokens`` are a subset of the URL's ``has`` array."""
    probes = urls.withColumn("token", explode("has"))
    candidates = join_small_table(
        probes, _build_inverted_index(rules), ["token"], "inner", spread_by="has"
    )
    return candidates.filter(size(array_except("tokens", "has")) == 0)


def _resolve_mined_verdicts(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    tokenized = addresses.withColumn("has", _tokens())
    matches = _match_rules(
        tokenized, rules.select("tokens", "verdict", "confidence", "support")
    )
    best = F.max(struct("confidence", "support", "verdict", "tokens"))
    return matches.groupBy(ADDRESS).agg(
        best["verdict"].alias("mined_verdict"),
        array_join(best["tokens"], " ").alias("mined_rule"),
        best["confidence"].alias("confidence"),
    )
