"""Evaluate a draft table of keyword rules before it replaces the standard rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.client_types import UNIDENTIFIED
from shelfcast.functions.keyword_rules import KeywordRule, apply_rules
from shelfcast.functions.text import find_keywords
from shelfcast.operators.joins import null_safe_join
from shelfcast.plans.prepare.dimensions import build_clients, deduplicate_clients
from shelfcast.plans.prepare.history import demand_totals
from shelfcast.session import create_local_dataframe
from shelfcast.sources.inputs import Inputs


def read_rules(rule_table: DataFrame) -> dict[int, KeywordRule]:
    """Collect the rules in ascending `rule_no` order, dropping null, empty and duplicate keywords."""
    return {
        row.rule_no: KeywordRule(
            row.type_label,
            tuple(dict.fromkeys(filter(None, row.keywords))),
            row.counts_as_known,
        )
        for row in rule_table.orderBy("rule_no").collect()
    }


def with_type_label(clients: DataFrame, rules: Sequence[KeywordRule]) -> DataFrame:
    """Add a `type_label` column by applying the rules to `client_name`."""
    return clients.withColumn(
        "type_label", apply_rules("client_name", rules, UNIDENTIFIED)
    )


def count_keyword_hits(clients: DataFrame, rules: dict[int, KeywordRule]) -> DataFrame:
    """Count matching clients per rule and keyword, in total and excluding earlier rules' matches."""
    keyword_rows = [
        (rule_no, keyword)
        for rule_no in sorted(rules)
        for keyword in rules[rule_no].keywords
    ]
    keywords = create_local_dataframe(
        clients.sparkSession, keyword_rows, "rule_no bigint, keyword string"
    )
    # Hits are returned in rule order, so a name's first hit belongs to its first matching rule.
    hits = find_keywords(F.col("client_name"), [keyword for _, keyword in keyword_rows])
    hit_counts = (
        clients.select(hits.alias("hits"))
        .selectExpr("get(hits, 0) AS first_hit", "explode_outer(hits) AS keyword")
        .groupBy("first_hit", "keyword")
        .count()
    )
    first_rules = keywords.groupBy(F.col("keyword").alias("first_hit")).agg(
        F.min("rule_no").alias("first_rule")
    )
    return (
        keywords.join(
            hit_counts.join(first_rules, "first_hit", "left"), "keyword", "left"
        )
        .groupBy("rule_no", "keyword")
        .agg(
            F.expr("coalesce(sum(`count`), 0) AS n_clients"),
            F.expr(
                "coalesce(sum(`count`) FILTER (WHERE first_rule = rule_no), 0) AS n_first"
            ),
        )
    )


def _read_draft_rules(inputs: Inputs) -> list[KeywordRule]:
    return list(read_rules(inputs.read("name_rules")).values())


def rule_chain_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every row of the client list with the draft rules. Each match replaces the whole value."""
    inputs = Inputs(spark, data_dir)
    return with_type_label(inputs.client_list, _read_draft_rules(inputs))


def keyword_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients matching each draft keyword, to identify unused or shadowed keywords."""
    inputs = Inputs(spark, data_dir)
    rules = read_rules(inputs.read("name_rules"))
    return count_keyword_hits(deduplicate_clients(inputs.client_list), rules)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how clients and their demand would move from the standard types to the draft labels."""
    inputs = Inputs(spark, data_dir)
    clients = with_type_label(
        build_clients(inputs.client_list), _read_draft_rules(inputs)
    )
    return (
        null_safe_join(clients, demand_totals(inputs.sales, "client_id"), ["client_id"])
        .groupBy("client_type", "type_label")
        .agg(
            F.expr("count(*) AS n_clients"),
            F.expr("coalesce(sum(n_sales), 0) AS n_sales"),
            F.expr("coalesce(sum(total_demand), 0) AS total_demand"),
        )
    )
