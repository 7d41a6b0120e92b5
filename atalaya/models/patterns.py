"""Frequent itemset and association rule mining over report attributes.

A basket has one item per attribute, so there are few distinct baskets and each has few subsets.
Reports are counted by basket in one scan, and all later counts are exact sums of those counts.
MLlib's FP-growth supports neither weights nor groups, and would build its trees from all rows.

With ``keys``, each group is mined independently within the same job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    getbit,
    lit,
    pmod,
    size,
    sort_array,
    struct,
)

from atalaya.functions.measures import meets_min_share, sum_or_zero
from atalaya.operators.joins import attach_summary, lookup_join, null_safe_join
from atalaya.operators.ranking import top_k_per_group
from atalaya.operators.tallies import Tallies
from atalaya.runtime import checkpoint, spread

BASKET_COLUMNS = ("zona", "sexo", "arma_medio", "spoa_caracterizacion")
ITEMSET_SUPPORT = 0.03
RULE_SUPPORT = 0.01
RULE_CONFIDENCE = 0.4
ERA_YEARS = 5


def format_itemset(items: Column | str) -> Column:
    """Format a sorted array of items as a pipe-delimited string."""
    return array_join(items, " | ")


def _era(year: Column, era_years: int) -> Column:
    return (year - pmod(year, lit(era_years))).alias("era")


def _explode_subsets(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per ``subset`` of its items."""
    bitmasks = explode(expr("sequence(0, shiftleft(1, size(items)) - 1)"))
    subset = F.filter("items", lambda _, i: getbit("choice", i) == 1)
    return baskets.withColumn("choice", bitmasks).withColumn("subset", subset)


def count_baskets(
    incidents: DataFrame | Tallies,
    keys: Sequence[str] = (),
    columns: Sequence[str] = BASKET_COLUMNS,
    era_years: int = ERA_YEARS,
) -> DataFrame:
    """Return each distinct basket's sorted ``items``, with its report count in ``baskets``.

    Items are formatted as ``column=value``, and nulls are skipped. ``era`` is the year rounded down
    to a multiple of ``era_years``.
    """
    if isinstance(incidents, Tallies):
        df = incidents.holding(*keys, *columns, "anio")
        year = col("anio")
        basket_count = sum_or_zero("reports")
    else:
        df = incidents
        year = F.year("fecha_hecho")
        basket_count = count("*")
    counts = df.groupBy(*keys, *columns, _era(year, era_years)).agg(
        basket_count.alias("baskets")
    )
    items = [
        concat(lit(f"{name}="), col(name).cast("string")) for name in (*columns, "era")
    ]
    return counts.withColumn("items", sort_array(array_compact(array(*items))))


def count_itemsets(
    baskets: DataFrame, min_support: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return itemsets meeting ``min_support``, with ``baskets`` and ``all_baskets`` counts."""
    counts = checkpoint(
        _explode_subsets(spread(baskets, *keys, "items"))
        .groupBy(*keys, col("subset").alias("items"))
        .agg(F.sum("baskets").alias("baskets"))
    )
    # Every basket contains the empty itemset, so its count is the total number of baskets.
    is_empty = size("items") == 0
    totals = counts.filter(is_empty).select(*keys, col("baskets").alias("all_baskets"))
    is_frequent = meets_min_share(col("baskets"), col("all_baskets"), min_support)
    return checkpoint(
        attach_summary(counts.filter(~is_empty), totals, keys).filter(is_frequent)
    )


def _support() -> Column:
    return (col("baskets") / col("all_baskets")).alias("support")


def _limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: list[str], limit: int | None
) -> DataFrame:
    return (
        df
        if limit is None
        else top_k_per_group(df, keys, order_by, limit).drop("row_no")
    )


def frequent_itemsets(
    itemsets: DataFrame,
    keys: Sequence[str] = (),
    min_support: float = ITEMSET_SUPPORT,
    sizes: tuple[int, int] = (2, 4),
    limit: int | None = None,
) -> DataFrame:
    """Filter the output of ``count_itemsets`` by support and size, and format items as strings.

    If ``limit`` is set, keep only that many of the most frequent itemsets per group.
    """
    is_frequent = meets_min_share(col("baskets"), col("all_baskets"), min_support)
    result = itemsets.filter(is_frequent & size("items").between(*sizes)).select(
        *keys,
        format_itemset("items").alias("items"),
        size("items").alias("item_count"),
        "baskets",
        _support(),
    )
    return _limit_per_group(result, keys, ["-baskets", "items"], limit)


def association_rules(
    itemsets: DataFrame,
    keys: Sequence[str] = (),
    min_confidence: float = RULE_CONFIDENCE,
    target: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Generate single-consequent association rules from the output of ``count_itemsets``.

    ``target`` filters by consequent, and ``limit`` keeps the top rules per group by confidence.
    """
    candidates = itemsets.filter(size("items") > 1).withColumn(
        "consequent", explode("items")
    )
    if target is not None:
        candidates = candidates.filter(col("consequent") == target)
    rules = candidates.withColumn(
        "antecedent", array_remove("items", col("consequent"))
    )
    antecedents = itemsets.select(
        *keys, col("items").alias("antecedent"), col("baskets").alias("with_antecedent")
    )
    consequents = itemsets.filter(size("items") == 1).select(
        *keys,
        get("items", 0).alias("consequent"),
        col("baskets").alias("with_consequent"),
    )
    rules = null_safe_join(rules, antecedents, [*keys, "antecedent"])
    rules = null_safe_join(rules, consequents, [*keys, "consequent"])
    n_joint = col("baskets")
    n_antecedent = col("with_antecedent")
    result = rules.filter(
        meets_min_share(n_joint, n_antecedent, min_confidence)
    ).select(
        *keys,
        format_itemset("antecedent").alias("antecedent"),
        "consequent",
        "baskets",
        _support(),
        (n_joint / n_antecedent).alias("confidence"),
        (n_joint / n_antecedent / (col("with_consequent") / col("all_baskets"))).alias(
            "lift"
        ),
    )
    return _limit_per_group(
        result, keys, ["-confidence", "antecedent", "consequent"], limit
    )


def apply_rules(
    incidents: DataFrame,
    baskets: DataFrame,
    rules: DataFrame,
    era_years: int = ERA_YEARS,
) -> DataFrame:
    """Return the reports that match the full antecedent of at least one rule.

    ``baskets`` must be the output of ``count_baskets`` for all of ``incidents``. Adds the number of
    matching ``rules``, and the ``antecedent`` and ``confidence`` of the highest-confidence rule,
    breaking ties by antecedent order. Rules are matched once per distinct basket, not per report.
    """
    keys = baskets.drop("items", "baskets").columns
    subsets = _explode_subsets(baskets).select(
        *keys, format_itemset("subset").alias("antecedent")
    )
    rule_lookup = checkpoint(rules.select("antecedent", "confidence"))
    matches = lookup_join(subsets, rule_lookup, ["antecedent"])
    match_summary = matches.groupBy(*keys).agg(
        count("*").cast("int").alias("rules"),
        F.min(struct(-col("confidence"), "antecedent"))["antecedent"].alias(
            "antecedent"
        ),
        F.max("confidence").alias("confidence"),
    )
    with_era = incidents.select("*", _era(F.year("fecha_hecho"), era_years))
    return lookup_join(with_era, checkpoint(match_summary), keys).drop("era")
