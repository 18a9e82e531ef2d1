"""Tests for column expressions on edge cases that a built-in or naive implementation would mishandle."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from transitloom.functions.modes import mode_priority, route_mode, service_label
from transitloom.functions.nested import flatten_json, flatten_nested
from transitloom.functions.parsing import (
    clock_hour,
    clock_seconds,
    finite_number,
    real_date,
)
from transitloom.functions.text import (
    language_tag,
    reduce_name,
    rtrim_space,
    slugify,
    title_case,
    trailing_word,
)

NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"

CASES = {
    slugify: {
        "Cœur_de Ville 2": "cœur de ville",
        "ﬁn²": "fin",
        f"E{ACUTE}té{NBSP}Weiß": "ete weiß",
        "12": "",
    },
    reduce_name: {
        "Gare de l'Est": "gare est",
        "Boulevard Sainte-Anne": "bd ste anne",
        "Saintes": "saintes",
        "Bel Bel": "bel bel",
        "RER A": "rer a",
        " Départ 2": " départ 2",
        "": "",
    },
    title_case: {
        "SAINT-DENIS l'église 2e": "Saint-Denis L'Église 2E",
        f"\tquai 🚌bas{NBSP}": "Quai 🚌Bas",
        " ": "",
    },
    trailing_word: {
        "101_a:Défense": "Défense",
        "101_M1": "101_M1",
        "101_a:": None,
        "101_a\n": None,
    },
    language_tag: {"fr-FR": "FR", "en": "EN", "fr-fr fr-fr": "FR FR-FR", "": None},
    rtrim_space: {f" a \t\n{NBSP}": " a"},
    route_mode: {
        " 3\t": "bus",
        "716": "bus",
        "717": "non renseigné",
        "03": "non renseigné",
        None: "non renseigné",
    },
    mode_priority: {"train": 1, "bus TAD": 4, "train TAD": 999, None: 999},
    clock_hour: {
        "7:05:00": 7,
        " 31 :00": 31,
        "8": 8,
        "7h30": None,
        "7.5:00": None,
        "": None,
        "9" * 12: None,
    },
    clock_seconds: {
        " 7:05:09 ": 25509,
        "100:00:00": 360000,
        "08:75:00": None,
        "08:15": None,
        "8:00:00\n": None,
    },
    finite_number: {
        " -1.5e1\t": -15.0,
        ".5": 0.5,
        "4,5": None,
        "4d": None,
        "NaN": None,
        "1e999": None,
        "": None,
    },
    real_date: {
        " 20261026 ": date(2026, 10, 26),
        "20260230": None,
        "2026-10-26": None,
        "202610261": None,
    },
    flatten_json: {
        '[{"a":null},{"b":[1]}]': '{"a":null},{"b":[1]}',
        '{"a":[1]}': '{"a":[1]}',
        "[]": "",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    expected = {None: None} | CASES[function]
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", function("text")).collect()) == expected


def test_long_names_are_not_truncated(spark):
    long_name = "Saint-Rémy de la " * 5000
    row = (
        spark.range(1)
        .select(reduce_name(F.lit(long_name)), title_case(F.lit(long_name)))
        .first()
    )
    assert tuple(row) == (("st remy " * 5000).strip(), long_name.strip().title())


def test_reduce_name_accepts_custom_stopwords_and_abbreviations(spark):
    reduced_name = reduce_name(
        F.lit("The High Street"), stopwords=["the"], abbreviations={"street": "st"}
    )
    assert spark.range(1).select(reduced_name).first()[0] == "high st"


def test_service_label_adds_suffix_for_on_demand_routes(spark):
    labels = (
        service_label(F.lit("bus"), F.lit(on_demand)) for on_demand in (True, False)
    )
    assert tuple(spark.range(1).select(*labels).first()) == ("bus TAD", "bus")


def test_flatten_nested_serializes_by_column_type(spark):
    nested_df = spark.createDataFrame(
        [([1, None, 2], [], None, [(1,), (None,)], (None,), 5)],
        "a array<int>, b array<int>, c array<int>, d array<struct<x: int>>, e struct<x: int>, f int",
    )
    assert tuple(flatten_nested(nested_df).first()) == (
        "1,2",
        "",
        None,
        '{"x":1},{"x":null}',
        '{"x":null}',
        5,
    )
