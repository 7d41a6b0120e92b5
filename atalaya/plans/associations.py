"""Association rule mining jobs over each report's zone, sex, weapon, era and legal class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from atalaya.models import patterns
from atalaya.models.patterns import ITEMSET_SUPPORT, RULE_CONFIDENCE, RULE_SUPPORT
from atalaya.operators.tallies import Tallies
from atalaya.plans.inputs import read_file_incidents
from atalaya.runtime import checkpoint, resolve_output_folder, releasing_intermediates
from atalaya.schemas import TARGET_CLASS
from atalaya.sinks.tables import write_table, write_tables


def _mine_itemsets(
    spark: SparkSession, data_dir: str, support: float, *keys: str
) -> DataFrame:
    baskets = patterns.count_baskets(read_file_incidents(spark, data_dir), keys)
    return patterns.count_itemsets(baskets, support, keys)


def incident_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per distinct basket of zone, sex, weapon, era and legal class."""
    return patterns.count_baskets(read_file_incidents(spark, data_dir)).select(
        patterns.format_itemset("items").alias("items"),
        size("items").alias("item_count"),
        "baskets",
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, support: float = ITEMSET_SUPPORT
) -> DataFrame:
    """Find itemsets of two to four attribute values that meet the minimum support."""
    return patterns.frequent_itemsets(
        _mine_itemsets(spark, data_dir, support), min_support=support
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    support: float = RULE_SUPPORT,
    confidence: float = RULE_CONFIDENCE,
) -> DataFrame:
    """Find all association rules that meet the minimum support and confidence."""
    itemsets = _mine_itemsets(spark, data_dir, support)
    return patterns.association_rules(itemsets, min_confidence=confidence)


def department_rules(
    spark: SparkSession,
    data_dir: str,
    support: float = RULE_SUPPORT,
    confidence: float = RULE_CONFIDENCE,
) -> DataFrame:
    """Mine rules per department to find regional patterns that miss the thresholds nationally."""
    itemsets = _mine_itemsets(spark, data_dir, support, "departamento")
    return patterns.association_rules(itemsets, ["departamento"], confidence)


def association_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = TARGET_CLASS,
    *,
    tallies: Tallies | None = None,
) -> DataFrame:
    """Find association rules whose consequent is the rare legal class ``target``.

    Writes the ``baskets``, ``itemsets`` and ``rules`` tables. Rules use a lower minimum support
    than the frequent itemsets because the rare class itself falls below the itemset threshold.
    """
    output_dir = resolve_output_folder(spark, output)
    incidents = tallies or read_file_incidents(spark, data_dir)
    baskets = patterns.count_baskets(incidents).select("items", "baskets")
    itemsets = patterns.count_itemsets(
        write_table(baskets, output_dir, "baskets"), RULE_SUPPORT
    )
    tables = write_tables(
        output_dir,
        itemsets=patterns.frequent_itemsets(itemsets),
        rules=patterns.association_rules(
            itemsets, target=f"spoa_caracterizacion={target}"
        ),
    )
    return tables["rules"]


def rule_flagged_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = TARGET_CLASS,
) -> DataFrame:
    """Flag reports that match a rule for the rare legal class ``target`` but lack that label.

    Writes them to ``flagged_reports`` for review, without changing their recorded class.
    """
    incidents = read_file_incidents(spark, data_dir, fill_class=False)
    projected = incidents.select("fecha_hecho", "cod_muni", *patterns.BASKET_COLUMNS)
    non_target_reports = projected.filter(
        ~col("spoa_caracterizacion").eqNullSafe(target)
    )
    with releasing_intermediates(spark):
        baskets = checkpoint(patterns.count_baskets(incidents))
        itemsets = patterns.count_itemsets(baskets, RULE_SUPPORT)
        rules = patterns.association_rules(
            itemsets, target=f"spoa_caracterizacion={target}"
        )
        flagged = patterns.apply_rules(non_target_reports, baskets, rules)
        return write_table(
            flagged, resolve_output_folder(spark, output), "flagged_reports"
        )
