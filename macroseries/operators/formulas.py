"""New indicators from formulas over kinds of series.

A formula is arithmetic over the catalog's kinds, such as
``bond_yield - pc1(price_index)``.  It is turned into one column expression over
a table with a column for each kind, so all formulas of one period length share
a scan and an aggregate.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.operators.current import knots
from macroseries.operators.indicators import region_series

#: Kinds with a value per quarter; a formula that names one is computed by quarters, others by months.
QUARTERLY_KINDS = frozenset({"gdp"})
#: Change against one year earlier in per cent.
YEAR_CHANGE = "pc1"
_OPERATIONS = {ast.Add: lambda a, b: a + b, ast.Sub: lambda a, b: a - b, ast.Mult: lambda a, b: a * b, ast.Div: F.try_divide}


class FormulaError(ValueError):
    """A formula that can't be read, or that names an unknown kind of series."""


@dataclass(frozen=True)
class Formula:
    """A formula that was read: its text, the kinds it needs now, and those it needs a year earlier."""

    text: str
    tree: ast.expr
    kinds: frozenset[str]
    earlier: frozenset[str]

    def column(self) -> Column:
        """Its value, from columns named as the kinds; the values a year earlier are below ``before``."""

        def value(node: ast.expr) -> Column:
            match node:
                case ast.Constant():
                    return F.lit(float(node.value))
                case ast.Name():
                    return F.col(f"now.{node.id}")
                case ast.UnaryOp():
                    return -value(node.operand) if isinstance(node.op, ast.USub) else value(node.operand)
                case ast.Call():
                    kind = node.args[0].id
                    return 100 * (F.try_divide(F.col(f"now.{kind}"), F.col(f"before.{kind}")) - 1)
            return _OPERATIONS[type(node.op)](value(node.left), value(node.right))

        return value(self.tree)


def read_formula(text: str, known: Collection[str] | None = None) -> Formula:
    """Read a formula over kinds, numbers, ``+ - * /``, parentheses and ``pc1(kind)``.

    Anything else raises a ``FormulaError`` that names the fault, as does a kind
    that is not among the ``known`` ones.
    """

    def fail(fault: str):
        raise FormulaError(f"formula {text!r}: {fault}")

    if odd := re.search(r"[^A-Za-z0-9_.+\-*/()\s]|\d_", text):
        fail(f"unexpected {odd[0]!r}")
    try:
        tree = ast.parse(" ".join(text.split()), mode="eval").body
    except SyntaxError as error:
        fail(f"{error.msg} at character {error.offset}")
    kinds, earlier = set(), set()

    def check(node: ast.expr) -> None:
        match node:
            case ast.Constant(value=int() | float()) if not isinstance(node.value, bool):
                pass
            case ast.Name():
                kinds.add(node.id)
            case ast.Call(func=ast.Name(id=name), args=[ast.Name(id=kind)], keywords=[]) if name == YEAR_CHANGE:
                kinds.add(kind)
                earlier.add(kind)
            case ast.UnaryOp(op=ast.USub() | ast.UAdd()):
                check(node.operand)
            case ast.BinOp() if type(node.op) in _OPERATIONS:
                check(node.left)
                check(node.right)
            case _:
                fail(f"{ast.unparse(node)!r} is not a number, a kind, {YEAR_CHANGE}(kind) or a sum, difference, product or quotient of them")

    check(tree)
    if not kinds:
        fail("it names no kind of series")
    if known is not None and (unknown := sorted(kinds - set(known))):
        fail(f"unknown kind {', '.join(unknown)}; known are {', '.join(sorted(known))}")
    return Formula(text, tree, frozenset(kinds), frozenset(earlier))


def period_values(history: DataFrame, catalog: DataFrame, kinds: Collection[str], period: str) -> DataFrame:
    """The mean value of each kind by region and period (``month`` or ``quarter``), a column for each kind."""
    chosen = region_series(catalog, sorted(kinds))
    values = knots(history.join(chosen, "series_id", "left_semi")).join(chosen, "series_id")
    means = values.groupBy("region", F.trunc("date", period).alias("period"), "kind").agg(F.avg("value").alias("value"))
    return means.groupBy("region", "period").agg(*[F.max(F.when(F.col("kind") == k, F.col("value"))).alias(k) for k in sorted(kinds)])


def formula_values(history: DataFrame, catalog: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """The value of every named formula by region and period.

    All formulas are read before anything is computed.  A period without one of
    the needed values, or with a divisor of zero, has no row.  Columns: name,
    region, period (its first day) and value.
    """
    read = {name: read_formula(text) for name, text in formulas.items()}
    known = [r.kind for r in catalog.select("kind").distinct().collect()]
    read = {name: read_formula(f.text, known) for name, f in read.items()}
    parts = []
    for period in ("month", "quarter"):
        own = {n: f for n, f in read.items() if (period == "quarter") == bool(f.kinds & QUARTERLY_KINDS)}
        if not own:
            continue
        table = period_values(history, catalog, frozenset().union(*(f.kinds for f in own.values())), period)
        rows, year = table.alias("now"), table.withColumn("period", F.add_months("period", 12)).alias("before")
        if any(f.earlier for f in own.values()):
            rows = rows.join(year, (F.col("now.region") == F.col("before.region")) & (F.col("now.period") == F.col("before.period")), "left")
        values = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), f.column().alias("value")) for n, f in own.items()]))
        parts.append(rows.select("now.region", "now.period", values.alias("one")).select("one.name", "region", "period", "one.value").where("value is not null"))
    if not parts:
        raise FormulaError("no formula given")
    return reduce(DataFrame.unionAll, parts)
