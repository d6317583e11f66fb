"""Formulas over series: worked values and named faults."""

from __future__ import annotations

import datetime as dt

import pytest

from macroseries.operators.formulas import FormulaError, formula_values, read_formula
from macroseries.operators.indicators import ratio_vintages, valuation

KINDS = ("gdp", "price_index", "policy_rate")
HISTORY = "series_id string, date date, value double, vintage_date date, loaded_at timestamp_ntz"
D = dt.date


@pytest.mark.parametrize("text, fault", [
    ("gdp +", "invalid syntax"), ("(gdp", "never closed"), ("gdp ** 2", "not a number"), ("gdp // 2", "not a number"),
    ("pc1(gdp + 1)", "not a number"), ("pc2(gdp)", "not a number"), ("pc1()", "not a number"), ("gdp price_index", "invalid syntax"),
    ("gdp # 1", "unexpected '#'"), ("__import__('os')", "unexpected"), ("gdp.real", "not a number"), ("", "invalid syntax"),
    ("1 + 2", "no kind"), ("gdp - gold / silver", "unknown kind gold, silver"), ("1_0 * gdp", "unexpected '1_'"), ("2j * gdp", "not a number"),
])
def test_faults_are_named(text, fault):
    with pytest.raises(FormulaError, match="formula") as error:
        read_formula(text, KINDS)
    assert fault in str(error.value)


def test_worked_values(spark):
    catalog = spark.createDataFrame([("P", "price_index", "X"), ("P0", "price_index", "X"), ("R", "policy_rate", "X"), ("G", "gdp", "X")], "series_id string, kind string, region string")
    rows = [("P", D(2020, 1, 1), 100.0), ("P", D(2021, 1, 1), 110.0), ("P", D(2021, 1, 11), 130.0), ("P", D(2021, 2, 1), 7.0), ("P0", D(2021, 1, 1), 1.0),
            ("R", D(2021, 1, 5), 2.0), ("R", D(2021, 2, 5), 4.0), ("R", D(2021, 3, 5), 0.0), ("G", D(2021, 1, 1), 50.0)]
    history = spark.createDataFrame([(*r, None, None) for r in rows], HISTORY)
    formulas = {"a": "policy_rate\n-  2*( pc1(price_index) - 1 ) / 4", "b": "-policy_rate / (policy_rate - 4)", "c": "gdp / policy_rate"}
    found = {(r.name, r.period): r.value for r in formula_values(history, catalog, formulas).collect()}
    assert found == pytest.approx({("a", D(2021, 1, 1)): 2 - 2 * (20 - 1) / 4, ("b", D(2021, 1, 1)): 1.0, ("c", D(2021, 1, 1)): 50 / 3})
    with pytest.raises(FormulaError, match="unknown kind gold"):
        formula_values(history, catalog, {"ok": "gdp", "bad": "gold"})


def test_what_was_known_when(spark):
    catalog = spark.createDataFrame([("M", "equity_index", "X"), ("G", "gdp", "X")], "series_id string, kind string, region string")
    at = dt.datetime(2021, 1, 1)
    rows = [("M", D(2021, 2, 3), 100.0, D(2021, 2, 4), at), ("M", D(2021, 2, 3), 100.0, D(2021, 2, 9), at), ("M", D(2021, 2, 3), 120.0, D(2021, 6, 1), at),
            ("G", D(2021, 1, 1), 50.0, D(2021, 4, 1), at), ("G", D(2021, 1, 1), 0.0, D(2021, 5, 1), at), ("G", D(2021, 1, 1), 40.0, D(2021, 5, 3), at),
            ("M", D(2021, 5, 4), 80.0, D(2021, 5, 4), at), ("M", D(2021, 5, 5), 60.0, D(2021, 5, 5), at), ("M", D(2021, 5, 6), 80.0, D(2021, 5, 6), at)]
    history = spark.createDataFrame(rows, HISTORY)
    found = sorted(tuple(r)[1:] for r in ratio_vintages(history, catalog).collect())
    assert found == [(D(2021, 2, 3), D(2021, 4, 1), D(2021, 4, 30), 100.0, 50.0, 2.0), (D(2021, 2, 3), D(2021, 5, 3), D(2021, 5, 31), 100.0, 40.0, 2.5),
                     (D(2021, 2, 3), D(2021, 6, 1), None, 120.0, 40.0, 3.0)]
    market = history.where("series_id = 'M'").groupBy("series_id", "date").agg({"value": "max"}).toDF("series_id", "date", "value")
    ranks = sorted(tuple(r)[1:] for r in valuation(market, history, catalog).collect())
    assert ranks == [(D(2021, 5, 4), 2.0, 0, 0, None), (D(2021, 5, 5), 1.5, 1, 0, 0.0), (D(2021, 5, 6), 2.0, 2, 1, 50.0)]
