"""Tests for column functions against hand-computed values and pure Python reference implementations."""

import csv
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions import csv_fields, numbers, product_names, text
from shelfcast.functions.client_types import STANDARD_RULES, client_type
from shelfcast.functions.keyword_rules import KeywordRule, apply_rules
from shelfcast.plans.clients.rules import read_rules
from shelfcast.session import create_local_dataframe


def evaluate(spark, values, expr, dtype="string"):
    """Evaluate `expr` with `values` as column ``x`` and return the results in input order."""
    result_df = create_local_dataframe(
        spark, enumerate(values), f"place int, x {dtype}"
    ).select("place", expr)
    return [value for _, value in sorted(result_df.collect())]


def test_standard_client_types(spark):
    expected = {
        "ESCUELA NORTE": "EDUCACAO",
        "CAFETERIA UNIVERSIDAD": "EDUCACAO",
        "POSTO SUR": "POSTO",
        "FARMACIA SOL": "HOSPITAL",
        "PAPELERIA SOL": "RESTAURANTE",
        "LA TIENDITA": "MERCADOS/COMERCIOS GERAIS",
        "WALL MART": "MERCADOS/COMERCIOS GERAIS",
        "OXXO PLAZA": "MERCADOS/COMERCIOS GERAIS",
        "SUPER DEL SUR": "SUPER MERCADO",
        "SUPER SOL": "SEM IDENTIFICACAO",
        "SAMS CLUB": "SEM IDENTIFICACAO",
        "FRUTAS SOL": "MERCADO FRESCO",
        "HOTEL SOL": "SERVICOS",
        "OXXO CENTRO": "LOJA OXXO",
        "REMISION SUR": "CORREIOS",
        "POLICIA SUR": "GOVERNO",
        "BIMBO NORTE": "LOJA BIMBO",
        "NO IDENTIFICADO": "FRANQUIA PEQUENA",
        "LUPITA": "SEM IDENTIFICACAO",
        "oxxo": "SEM IDENTIFICACAO",
        "": "SEM IDENTIFICACAO",
        None: None,
    }
    assert evaluate(spark, expected, client_type("x")) == list(expected.values())
    assert {rule.label for rule in STANDARD_RULES} < set(expected.values())


def relabel_sequentially(name, rules):
    if not any(
        keyword in name
        for rule in rules
        if rule.counts_as_known
        for keyword in rule.keywords
    ):
        return "?"
    for rule in rules:
        if any(keyword in name for keyword in rule.keywords):
            name = rule.label
    return name


short_text = st.text("ab.\\( ", min_size=1, max_size=3)
rule_chains = st.lists(
    st.builds(KeywordRule, short_text, st.lists(short_text, max_size=3), st.booleans()),
    max_size=5,
)


@settings(max_examples=20, deadline=None, database=None)
@given(
    rules=rule_chains,
    names=st.lists(st.text("ab.\\( ", max_size=6), min_size=10, max_size=30),
)
def test_rule_chain_matches_sequential_relabeling(spark, rules, names):
    labels = evaluate(spark, names, apply_rules("x", rules, "?"))
    assert labels == [relabel_sequentially(name, rules) for name in names]


def test_large_rule_tables_are_supported(spark):
    rng = random.Random(1)
    keywords = [f"<{n}>" for n in range(1200)]
    rule_rows = [
        (n, rng.choice(keywords), [keywords[n]], n % 2 == 0) for n in range(1001)
    ]
    schema = "rule_no bigint, type_label string, keywords array<string>, counts_as_known boolean"
    rules = list(read_rules(create_local_dataframe(spark, rule_rows, schema)).values())
    names = ["".join(rng.choices(keywords, k=2)) for _ in range(200)]
    assert len(rules) == 1001
    assert evaluate(spark, names, apply_rules("x", rules, "?")) == [
        relabel_sequentially(name, rules) for name in names
    ]


@pytest.mark.parametrize(
    "keyword", ["'", "\\", "\\n", "\\u0041", "${spark.master}", "%_", "\n", "`--"]
)
def test_special_characters_in_keywords_match_literally(spark, keyword):
    names = [f"A{keyword}B", "A", "local[*]"]
    assert evaluate(spark, names, text.contains_any("x", [keyword])) == [
        True,
        False,
        False,
    ]


def test_product_name_parsing(spark):
    expected = {
        "Nito 1p 62g BIM 1": ("Nito ", 1, 62, 62),
        "Pan Blanco 640g BIM 2": ("Pan Blanco ", None, 640, None),
        "Tortilla 12p 1Kg TR 3": ("Tortilla ", 12, 1000, 83.3),
        "Harina 1.5Kg BIM 4": ("Harina ", None, 5000, None),
        "Jugo 500ml JMX 5": ("Jugo ", None, None, None),
        "100pct Integral 680g ORO 6": ("", None, 680, None),
        "Roles 6p 125g": ("Roles ", 6, None, None),
        "SIN DATOS": ("SIN DATOS", None, None, None),
        "Pan 2kg BIM 9": ("Pan ", None, None, None),
        "Barra 4p 125g 2p 50Kg BIM 10": ("Barra ", 4, 125, 31.2),
        "Mini 0p 10g BIM 11": ("Mini ", 0, 10, None),
        None: (None, None, None, None),
    }
    name = F.col("x")
    pieces = product_names.pieces(name)
    weight = product_names.weight_grams(name)
    parsed = F.struct(
        product_names.short_name(name),
        pieces,
        weight,
        product_names.weight_per_piece(weight, pieces),
    )
    assert evaluate(spark, expected, parsed) == list(expected.values())


def test_ties_round_to_even(spark):
    rounded = evaluate(
        spark,
        [31.25, 31.75, -0.25, 2.04, None],
        numbers.round_to_tenth(F.col("x")),
        "double",
    )
    assert rounded == [31.2, 31.8, -0.2, 2.0, None]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, values, numbers.finite_or_null(F.col("x")), "double") == [
        1.5,
        *[None] * 4,
    ]


def test_out_of_range_values_are_nulled_not_clamped(spark):
    actual = evaluate(
        spark,
        [5.9, 6.0, 8.0, 8.1],
        numbers.null_outside_range(F.col("x"), 6, 8),
        "double",
    )
    assert actual == [None, 6.0, 8.0, None]


def test_words_are_split_only_on_ascii_whitespace(spark):
    words = evaluate(
        spark, [" A\tB\r\nA  a,", "A B", ""], text.distinct_words(F.col("x"))
    )
    assert words == [["A", "B", "a,"], ["A B"], []]


@pytest.mark.parametrize("separator", [",", ";", "|", "\t", "^"])
def test_split_fields_matches_python_csv_reader(spark, separator):
    lines = [
        line.replace(",", separator)
        for line in ['a,"b,c",', ",,", '"",x,"y"', "a b", '","']
    ]
    fields = csv_fields.split_fields(F.col("x"), separator)
    unquoted = F.transform(fields, csv_fields.without_enclosing_quotes)
    assert evaluate(spark, lines, unquoted) == list(
        csv.reader(lines, delimiter=separator)
    )


def test_split_fields_handles_very_long_lines(spark):
    line = ",".join(['"a""b"' * 20_000, *["1"] * 50_000])
    assert evaluate(spark, [line], F.size(csv_fields.split_fields(F.col("x")))) == [
        50_001
    ]


def test_split_fields_rejects_quote_as_separator(spark):
    with pytest.raises(ValueError, match="separator"):
        csv_fields.split_fields(F.col("x"), '"')
