"""Filter pages by URL, using a host and path allow/block list first, then rules mined from labelled URLs."""

import math
from collections.abc import Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_repeat,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from subledger.functions.columns import (
    with_columns_evaluated_once,
    alias_columns,
    or_else,
)
from subledger.llm.columns import ascii_lower
from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.operators.ordering import first_per_key
from subledger.storage.scratch import (
    materialize,
    materialize_counting,
    materialize_result,
)

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
MINED_RULES_SCHEMA = "antecedent array<string>, support bigint, confidence double"
# FP-growth enumerates every subset of a basket that is itself frequent, which is too slow above this many tokens.
LISTABLE_TOKENS = 16


def url_host(url: Column) -> Column:
    return ascii_lower(regexp_extract(or_else(url, ""), URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    return regexp_extract(or_else(url, ""), URL_PARTS_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's sorted, distinct words, prefixed by component (e.g. ``host:casino``). Numbers are excluded."""

    def extract_tokens(prefix: str, group: int) -> Column:
        text = lower(regexp_extract(or_else(url, ""), URL_PARTS_PATTERN, group))
        return transform(
            regexp_extract_all(text, lit(r"\p{L}+"), 0),
            lambda word: concat(lit(prefix), word),
        )

    return sort_array(
        array_distinct(
            concat(
                extract_tokens("host:", 1),
                extract_tokens("path:", 2),
                extract_tokens("query:", 3),
            )
        )
    )


def _matches(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``antecedent`` is a subset of its ``tokens``.

    The inverted index keys each rule by its rarest token only, so very common tokens, such as top-level domains,
    produce almost no candidates.
    """
    probes = token_sets.withColumn("token", explode("tokens"))
    postings = rules.withColumn("token", explode("antecedent"))
    postings_with_counts = lookup(
        postings, probes.groupBy("token").count(), "token", spread="antecedent"
    )
    index = materialize(
        first_per_key(
            postings_with_counts, rules.columns, ["count", "token"], ["token"]
        )
    )
    candidates = lookup(probes, index, "token", spread="tokens", how="inner")
    return candidates.filter(size(array_except("antecedent", "tokens")) == 0).drop(
        "token"
    )


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.0005,
    min_count: int = 10,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Mine all blocking rules ``(antecedent, support, confidence)`` from ``(url, is_bad)`` rows.

    An antecedent is a token itemset of any size that is frequent among bad URLs: its support must reach both
    ``min_count`` and the fraction ``min_support`` of all labelled URLs. A rule is pruned if its confidence is below
    ``min_confidence`` or no higher than that of a proper subset.

    FP-growth runs on the baskets of bad URLs, regardless of length, and only the resulting itemsets are counted in
    good URLs. Baskets exclude tokens that have confidence 1 on their own or appear in every URL, since larger
    itemsets containing them are always pruned. Tokens that always co-occur are collapsed into one. Long baskets that
    are themselves frequent have too many frequent subsets to enumerate, so they are mined with a level-wise search
    that stops at rules with confidence 1.

    Rows with a null label are ignored, null URLs have no tokens, and duplicate rows each count. Other columns are
    ignored, regardless of name. The result is empty if there are too few bad URLs.
    """

    def mine_rules() -> DataFrame:
        tokenized = labelled.filter("is_bad IS NOT NULL").select(
            "is_bad", url_tokens(col("url")).alias("tokens")
        )
        url_counts = tokenized.groupBy("tokens").agg(
            *alias_columns(bad=count_if("is_bad"), urls=F.count("*"))
        )
        examples = materialize(
            url_counts.withColumn("row", monotonically_increasing_id())
        )
        total_urls = examples.agg(F.sum("urls")).first()[0] or 0
        support_threshold = max(min_count, math.ceil(min_support * total_urls))
        occurrences = examples.select(
            "row", "bad", "urls", explode("tokens").alias("token")
        )
        frequent = materialize(
            _compute_token_stats(occurrences).filter(
                col("support") >= support_threshold
            )
        )
        token_groups = materialize(
            _group_equivalent_tokens(
                frequent.filter((col("confidence") < 1) & (col("seen_in") < total_urls))
            )
        )
        baskets, oversized_count = materialize_counting(
            _build_baskets(occurrences, token_groups, support_threshold),
            "is_unlistable",
        )
        candidate_dfs = [
            _mine_rules_with_fp_growth(baskets, support_threshold),
            *(
                _mine_rules_levelwise(baskets, support_threshold, min_confidence)
                if oversized_count
                else ()
            ),
        ]

        strong_rules = materialize(
            union_by_name(candidate_dfs)
            .filter(col("confidence") >= min_confidence)
            .distinct()
        )
        subrules = _matches(
            strong_rules.selectExpr("antecedent AS tokens", "confidence AS own"),
            strong_rules,
        )
        redundant = subrules.filter(
            "tokens != antecedent AND confidence >= own"
        ).selectExpr("tokens AS antecedent")
        multi_token_rules = materialize(
            strong_rules.filter("size(antecedent) > 1").join(
                redundant, "antecedent", "anti"
            )
        )
        single_token_rules = frequent.filter(
            col("confidence") >= min_confidence
        ).withColumn("antecedent", array("token"))
        return union_by_name(
            [single_token_rules, _expand_rules(multi_token_rules, token_groups)]
        ).select("antecedent", "support", "confidence")

    return materialize_result(labelled.sparkSession, mine_rules)


def _scores() -> list[Column]:
    return alias_columns(support=F.sum("bad"), confidence=F.sum("bad") / F.sum("urls"))


def _compute_token_stats(occurrences: DataFrame) -> DataFrame:
    """Compute each token's scores, URL count (``seen_in``) and a 128-bit fingerprint of its URL set (``company``)."""
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), "row")) for seed in range(2)))
    return occurrences.groupBy("token").agg(
        *_scores(), *alias_columns(seen_in=F.sum("urls"), company=fingerprint)
    )


def _group_equivalent_tokens(token_stats: DataFrame) -> DataFrame:
    """Map each ``token`` to its representative (``head``), the smallest token that occurs in exactly the same URLs."""
    representatives = token_stats.groupBy("company").agg(F.min("token").alias("head"))
    return lookup(token_stats, representatives, "company", spread="token").select(
        "head", "token"
    )


def _expand_rules(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand rules over representative tokens into one rule per combination of equivalent tokens."""
    max_length = rules.agg(F.max(size("antecedent"))).first()[0] or 0
    rules = rules.withColumn("chosen", array().cast("array<string>"))
    for i in range(max_length):
        expanded = lookup(
            rules.withColumn("head", get("antecedent", i)),
            token_groups,
            "head",
            spread="antecedent",
        )
        rules = expanded.withColumn(
            "chosen", array_append("chosen", col("token"))
        ).drop("token")
    return rules.withColumn("antecedent", sort_array(array_compact("chosen")))


def _build_baskets(
    occurrences: DataFrame, token_groups: DataFrame, support_threshold: int
) -> DataFrame:
    """Build one basket per distinct set of representative ``tokens``, with its ``bad`` and total ``urls`` counts."""
    return (
        lookup(
            occurrences,
            token_groups.filter("token = head"),
            "token",
            spread="row",
            how="semi",
        )
        .groupBy("row", "bad", "urls")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .groupBy("tokens")
        .agg(*alias_columns(row=F.min("row"), bad=F.sum("bad"), urls=F.sum("urls")))
        .withColumn(
            "is_unlistable",
            (col("bad") >= support_threshold) & (size("tokens") > LISTABLE_TOKENS),
        )
    )


def _mine_rules_with_fp_growth(baskets: DataFrame, support_threshold: int) -> DataFrame:
    """Mine frequent itemsets from baskets not marked ``is_unlistable``, then score them against all baskets.

    Each basket is replicated at most ``support_threshold`` times, since that already makes it frequent.
    """
    copies = explode(
        array_repeat("tokens", least("bad", lit(support_threshold)).cast("int"))
    )
    bad_baskets, count = materialize_counting(
        baskets.filter("NOT is_unlistable").select(copies.alias("items"))
    )
    if count < support_threshold:
        return baskets.sparkSession.createDataFrame([], MINED_RULES_SCHEMA)
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(
            minSupport=(support_threshold - 0.5) / count, numPartitions=num_partitions
        )
        .fit(bad_baskets)
        .freqItemsets
    )
    candidates = materialize(itemsets.select(sort_array("items").alias("antecedent")))
    return (
        _matches(baskets.repartition(num_partitions, "row"), candidates)
        .groupBy("antecedent")
        .agg(*_scores())
    )


def _mine_rules_levelwise(
    baskets: DataFrame, support_threshold: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield scored frequent itemsets that occur in an ``is_unlistable`` basket, in order of increasing size.

    Two bounds prune the search without losing rules. First, a token that excludes no good URL from an itemset
    excludes none from its supersets, so their confidence is at least as high without it. Second, no superset can
    have a confidence above the itemset's ``ceiling``, the highest fraction of bad URLs in any basket containing it.
    """
    basket_cols = ["row", "bad", "urls", "is_unlistable"]
    bounds = alias_columns(
        good=F.sum("urls") - F.sum("bad"), ceiling=F.max(col("bad") / col("urls"))
    )
    can_improve = (col("ceiling") > col("confidence")) & (
        col("ceiling") >= min_confidence
    )
    frontier = baskets.select(
        *basket_cols,
        *alias_columns(stem=array().cast("array<string>"), endings=col("tokens"))
    )
    extendable = None
    while True:
        candidates = frontier.select(
            *basket_cols, "stem", explode("endings").alias("ending")
        )
        candidates = candidates.withColumn(
            "antecedent", concat("stem", array("ending"))
        )
        itemsets = (
            candidates.groupBy("antecedent")
            .agg(*_scores(), *bounds, bool_or("is_unlistable").alias("is_wanted"))
            .filter(col("is_wanted") & (col("support") >= support_threshold))
        )
        itemsets = materialize(
            itemsets
            if extendable is None
            else _prune_redundant_itemsets(itemsets, extendable)
        )
        yield itemsets.select("antecedent", "support", "confidence")

        extendable = itemsets.filter(can_improve)
        prefix_groups, count = materialize_counting(
            lookup(
                candidates,
                extendable.select("antecedent"),
                "antecedent",
                spread="row",
                how="semi",
            )
            .groupBy(*basket_cols, "stem")
            .agg(sort_array(collect_list("ending")).alias("endings"))
            .filter(size("endings") > 1)
        )
        if not count:
            return
        frontier = prefix_groups.select(
            "*", posexplode("endings").alias("place", "ending")
        ).select(
            *basket_cols,
            *alias_columns(
                stem=concat("stem", array("ending")),
                endings=F.slice("endings", col("place") + 2, size("endings")),
            )
        )


def _prune_redundant_itemsets(itemsets: DataFrame, extendable: DataFrame) -> DataFrame:
    """Keep an itemset only if every subset with one token removed is in ``extendable`` and matches more good URLs."""
    subsets = itemsets.withColumn(
        "part",
        explode(expr("transform(antecedent, one -> array_remove(antecedent, one))")),
    )
    subset_stats = extendable.selectExpr("antecedent AS part", "good AS part_good")
    more_selective = lookup(
        subsets, subset_stats, "part", spread="antecedent", how="inner"
    ).filter("good < part_good")
    return (
        more_selective.groupBy(itemsets.columns)
        .count()
        .filter(col("count") == size("antecedent"))
        .drop("count")
    )


def _entries_by_host(hosts: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Collect the list entries matching each host or its parent domains, as structs that compare by precedence."""
    domain = ascii_lower(col("host"))
    prefix = or_else("path", "")
    entry = struct(
        *alias_columns(
            length=length(concat(domain, prefix)),
            host_length=length(domain),
            verdict=col("verdict"),
            rule=concat(domain, prefix),
            prefix=prefix,
        )
    )
    entries = materialize(
        listed_rules.dropna(subset=["host", "verdict"]).select(
            *alias_columns(domain=domain, entry=entry)
        )
    )
    max_labels = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -1 - depth) for depth in range(max_labels))
        )
    )
    matched = lookup(
        hosts.withColumn("domain", explode(domains)),
        entries,
        "domain",
        spread="host",
        how="inner",
    )
    return materialize(
        matched.groupBy("host").agg(collect_set("entry").alias("entries"))
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame | None = None
) -> DataFrame:
    """Classify each ``url``, adding or replacing ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict``.

    An entry ``(host, path, verdict)`` in ``listed_rules`` matches its host and all subdomains if its path is a prefix
    of the URL's path. ``rule`` is the longest match, with ties broken by the longer host, then in favour of blocking.
    If no entry matches, a URL is blocked when it contains all the tokens of a rule in ``mined_rules``.
    ``mined_rule`` is the match with the highest confidence, then the highest support, then the last lexicographically.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Duplicate rows are preserved.
    Rules are matched once per distinct host and token set, so both rule tables can be arbitrarily large.
    """
    url = col("row.url")
    parsed = with_columns_evaluated_once(
        pages.select(struct("*").alias("row")),
        host=url_host(url),
        path=url_path(url),
        tokens=url_tokens(url),
    )
    distinct_keys = materialize(parsed.select("host", "tokens").distinct())
    host_entries = _entries_by_host(
        distinct_keys.select("host").distinct(), listed_rules
    )
    joined = lookup(parsed, host_entries, "host", spread=url)
    if mined_rules is None:
        joined = joined.withColumn("mined_rule", lit(None).cast("array<string>"))
    else:
        best_rule = F.max(struct("confidence", "support", "antecedent"))[
            "antecedent"
        ].alias("mined_rule")
        best_matches = materialize(
            _matches(distinct_keys.select("tokens"), mined_rules)
            .groupBy("tokens")
            .agg(best_rule)
        )
        joined = lookup(joined, best_matches, "tokens", spread=url)

    best_entry = array_max(
        F.filter("entries", lambda entry: startswith("path", entry["prefix"]))
    )
    verdict = coalesce(
        best_entry["verdict"], when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    row = col("row")
    for name, value in {
        "host": col("host"),
        "path": col("path"),
        "rule": best_entry["rule"],
        "mined_rule": col("mined_rule"),
        "verdict": verdict,
    }.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")
