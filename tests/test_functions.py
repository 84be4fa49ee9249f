"""Column expressions on literal rows."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from dashprep.functions import clean_label, fold_accents, norm_category, parse_fare, squish


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_fare_forms(spark):
    values = ["2.35", "2,35 €", "EUR 2.35", "€2.35", "2.35EUR", "  2.35 ", "eur2,35", "FREE", "free",
              "n/a", "", None, "2.355", "abc", "12", "3.5", "1.234,56", "€", "EUR"]
    got = _one_col(spark, values, parse_fare)
    d = Decimal
    assert got == [d("2.35")] * 7 + [d("0.00"), d("0.00"), None, None, None, None, None, d("12.00"),
                                     d("3.50"), None, None, None]


def test_clean_label_laws(spark):
    composed = "Plaça  Central\tIntercanvi "
    decomposed = unicodedata.normalize("NFD", composed).upper()
    got = _one_col(spark, [composed, decomposed, "   ", None, "\n"], clean_label)
    assert got[0] == got[1] == "plaça central intercanvi"
    assert got[2:] == [None, None, None]


def test_squish_keeps_case_and_collapses_new_lines(spark):
    assert _one_col(spark, ["  Freno\n\n roto  "], squish) == ["Freno roto"]


def test_norm_category(spark):
    assert _one_col(spark, [" ELECTRIC ", "classic", "", None], norm_category) == \
        ["electric", "classic", None, None]


def test_fold_accents_matches_all_forms(spark):
    forms = ["FRENO", "fréno", unicodedata.normalize("NFD", "fréno"), "Frenó"]
    assert set(_one_col(spark, forms, fold_accents)) == {"freno"}
