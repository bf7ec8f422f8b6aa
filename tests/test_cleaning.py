"""Cleaning and typing of Brazilian-formatted indicator text, worked out by hand."""

from __future__ import annotations

import pytest

from fundlens.operators.cleaning import clean_locale_columns, coerce_columns

# (input, as double, as integer, nullable double, scaled double)
CASES = [
    ("R$ 1.234,56", 1234.56, 1234, 1234.56, 1234.56),
    ("12,5%", 12.5, 12, 12.5, 12.5),
    ("-7,9%", -7.9, -7, -7.9, -7.9),
    ("15.432", 15432.0, 15432, 15432.0, 15432.0),
    ("199.999,99", 199999.99, 199999, 199999.99, 199999.99),
    ("12.5", 125.0, 125, 125.0, 125.0),
    ("\t8,5\n", 8.5, 8, 8.5, 8.5),
    (" R$ 3,00\n", 3.0, 3, 3.0, 3.0),
    ("-", 0.0, 0, None, 0.0),
    ("-%", 0.0, 0, None, 0.0),
    ("", 0.0, 0, None, 0.0),
    (None, 0.0, 0, None, 0.0),
    ("N/A", 0.0, 0, None, 0.0),
    ("R$10,00", 0.0, 0, None, 0.0),
    ("1,2 B", 0.0, 0, None, 0.0),
    ("1d", 0.0, 0, None, 0.0),
    ("inf", 0.0, 0, None, 0.0),
    ("NaN", 0.0, 0, None, 0.0),
    ("15 K", 150.0, 150, 150.0, 15000.0),
    ("1,50 K", 1.5, 1, 1.5, 1500.0),
    ("2 M", 20000.0, 20000, 20000.0, 2000000.0),
    ("2,35 M", 2.35, 2, 2.35, 2350000.0),
    ("R$ 46,24 M", 46.24, 46, 46.24, 46240000.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, text, text) for i, (text, *_ ) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id long, price string, holders string")


def _collect(df):
    return {r["id"]: r for r in df.collect()}


def test_default_typing(raw):
    got = _collect(coerce_columns(raw, columns=("price", "holders"), integer_columns=("holders",)))
    for i, (text, as_double, as_int, *_ ) in enumerate(CASES):
        assert got[i]["price"] == pytest.approx(as_double), text
        assert got[i]["holders"] == as_int, text


def test_nullable_typing(raw):
    got = _collect(coerce_columns(raw, columns=("price",), fill=None))
    for i, (text, _, _, nullable, _) in enumerate(CASES):
        if nullable is None:
            assert got[i]["price"] is None, text
        else:
            assert got[i]["price"] == pytest.approx(nullable), text


def test_scaled_suffixes(raw):
    got = _collect(coerce_columns(raw, columns=("price",), scale_suffixes=True))
    for i, (text, _, _, _, scaled) in enumerate(CASES):
        assert got[i]["price"] == pytest.approx(scaled), text


def test_scaled_values_are_those_of_the_decimal_number(spark):
    texts = {"8,36 M": 8360000, "1,50 K": 1500, "0,0015 K": 1, "R$ 46,24 M": 46240000, "1e2 K": 100000, "9e18 M": 0, "N/A K": 0, ",5 K": 500, "5, K": 5000, ", K": 0}
    rows = spark.createDataFrame([(text, text) for text in texts], "price string, holders string")
    found = coerce_columns(rows, scale_suffixes=True).collect()
    assert [row.holders for row in found] == list(texts.values())
    assert found[0].price == 8360000.0


def test_clean_text_steps(spark):
    df = spark.createDataFrame([("R$ 1.234,56",), ("12,5%",), ("1,50 K",), ("15 K",), ("-%",), (None,)], "price string")
    got = [r["price"] for r in clean_locale_columns(df).collect()]
    assert got == ["1234.56", "12.5", "1.500", "150", "0", None]


def test_non_string_columns_pass_through(spark):
    df = spark.createDataFrame([(1.5, "2,5")], "price double, cash string")
    row = clean_locale_columns(df).first()
    assert row["price"] == 1.5 and row["cash"] == "2.5"


def test_absent_columns_are_skipped(spark):
    df = spark.createDataFrame([("3,5",)], "price string")
    assert coerce_columns(df).first()["price"] == 3.5
