"""Label text using an ordered chain of keyword rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import contains_any


@dataclass(frozen=True)
class KeywordRule:
    """A rule that replaces an entire value with `label` if it contains any of the literal `keywords`.

    A value keeps its label only if it matches at least one rule with `counts_as_known` set.
    """

    label: str
    keywords: Sequence[str]
    counts_as_known: bool = True


def apply_rules(column: str, rules: Sequence[KeywordRule], fallback: str) -> Column:
    """Apply the rules to a column in order. Unknown values map to `fallback`; nulls are preserved.

    Each rule receives the output of the previous one. After the first match that output is a constant
    label, so the rest of the chain is resolved on the driver, once per rule. Each row then evaluates
    a single flat CASE expression, regardless of the chain's length.
    """
    case_expr = F.when(F.isnull(column), F.col(column))
    weak_rule_indices = [
        index for index, rule in enumerate(rules) if not rule.counts_as_known
    ]
    for index, rule in enumerate(rules):
        remaining_rules = rules[index + 1 :]
        if [index] == weak_rule_indices[:1]:
            # A single fallback branch covers all rules with counts_as_known=False.
            weak_words = [word for i in weak_rule_indices for word in rules[i].keywords]
            known_words = [
                word
                for other in remaining_rules
                if other.counts_as_known
                for word in other.keywords
            ]
            case_expr = case_expr.when(
                contains_any(column, weak_words) & ~contains_any(column, known_words),
                fallback,
            )
        case_expr = case_expr.when(
            contains_any(column, rule.keywords),
            _final_label(rule.label, remaining_rules),
        )
    return case_expr.otherwise(fallback)


def _final_label(label: str, remaining_rules: Sequence[KeywordRule]) -> str:
    for rule in remaining_rules:
        if any(keyword in label for keyword in rule.keywords):
            label = rule.label
    return label
