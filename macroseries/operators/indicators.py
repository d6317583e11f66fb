"""The market-to-GDP indicator (market index over real GDP) per region.

The catalog pairs each region's equity index with its GDP series.  GDP is
quarterly, so it is brought to days (linear or spline) before the ratio,
averaged against quarters, or taken as known on each day from its
vintages, which avoids looking ahead.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries.functions.parse import is_missing
from macroseries.operators.current import knots
from macroseries.operators.interpolate import interp_linear, interp_spline

MARKET_KIND = "equity_index"
GDP_KIND = "gdp"
#: The catalog's kinds of series, as columns of the daily panel.
PANEL_KINDS = ("equity_index", "policy_rate", "bond_yield", "gdp", "price_index", "unemployment")


def region_pairs(catalog: DataFrame) -> DataFrame:
    """region, market_id, gdp_id for regions that have both series."""
    market = catalog.where(F.col("kind") == MARKET_KIND).select("region", F.col("series_id").alias("market_id"))
    gdp = catalog.where(F.col("kind") == GDP_KIND).select("region", F.col("series_id").alias("gdp_id"))
    return market.join(gdp, "region")


def paired_history(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """History rows of the market and GDP series only, selected before any
    aggregation so the indicator never shuffles unrelated series."""
    pairs = region_pairs(catalog)
    ids = (pairs.select(F.col("market_id").alias("series_id"))
           .unionByName(pairs.select(F.col("gdp_id").alias("series_id"))))
    return history.join(ids, "series_id", "left_semi")


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def _market(knots: DataFrame, pairs: DataFrame) -> DataFrame:
    return knots.join(pairs.select("region", F.col("market_id").alias("series_id")), "series_id").select(
        "region", "date", F.col("value").alias("market_value"))


def _gdp_knots(knots: DataFrame, pairs: DataFrame) -> DataFrame:
    return knots.join(pairs.select(F.col("gdp_id").alias("series_id")), "series_id", "left_semi")


def indicator_ratio(market: DataFrame, gdp: DataFrame, method: str = "linear",
                    key: str = "region") -> DataFrame:
    """Daily market value over GDP interpolated to that day, per ``key``.

    Both inputs hold (key, date, value) with usable values only.  GDP is
    interpolated per key (``linear`` or ``spline``) between its knots;
    market days outside the GDP knot range give no row and a zero GDP gives
    a NULL ratio.  Columns: key, date, market_value, gdp_value, ratio.
    """
    interp = {"linear": interp_linear, "spline": interp_spline}[method]
    gdp_daily = interp(gdp.select(F.col(key).alias("series_id"), "date", "value")).select(
        F.col("series_id").alias(key), "date", F.col("value").alias("gdp_value"))
    # Days are many more than the knots they come from, by which the planner sizes them: never broadcast them.
    joined = market.select(key, "date", F.col("value").alias("market_value")).join(gdp_daily.hint("merge"), [key, "date"])
    return joined.select(key, "date", "market_value", "gdp_value",
                         _ratio("market_value", "gdp_value").alias("ratio"))


def daily_ratio(knots: DataFrame, catalog: DataFrame, method: str = "linear") -> DataFrame:
    """Daily market-to-GDP ratio of every region the catalog pairs."""
    pairs = region_pairs(catalog)
    market = knots.join(pairs.select("region", F.col("market_id").alias("series_id")), "series_id")
    gdp = knots.join(pairs.select("region", F.col("gdp_id").alias("series_id")), "series_id")
    return indicator_ratio(market.select("region", "date", "value"), gdp.select("region", "date", "value"),
                           method)


def quarterly_ratio(knots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Average market value over each GDP figure's quarter, divided by it.

    The quarter of a GDP date q is [q, q + 3 months).  Each GDP knot is
    keyed by the (at most four) months its quarter touches, and market days
    join on their month, so the range join is an equi-join with bounded
    fan-out instead of a comparison of all pairs.
    """
    pairs = region_pairs(catalog)
    gdp = _gdp_knots(knots, pairs).join(
        pairs.select("region", F.col("gdp_id").alias("series_id")), "series_id").select(
        "region", F.col("date").alias("quarter"), F.col("value").alias("gdp_value"))
    months = F.sequence(F.trunc("quarter", "month"),
                        F.trunc(F.date_sub(F.add_months("quarter", 3), 1), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    gdp_months = gdp.withColumn("_month", F.explode(months))
    market = _market(knots, pairs).withColumn("_month", F.trunc("date", "month"))
    joined = market.join(gdp_months, ["region", "_month"]).where(
        (F.col("date") >= F.col("quarter")) & (F.col("date") < F.add_months("quarter", 3)))
    agg = joined.groupBy("region", "quarter", "gdp_value").agg(
        F.avg("market_value").alias("market_avg"), F.count(F.lit(1)).alias("n_days"))
    return agg.select("region", "quarter", "market_avg", "n_days", "gdp_value",
                      _ratio("market_avg", "gdp_value").alias("ratio"))


def point_in_time_ratio(market_knots: DataFrame, gdp_history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Market value over the GDP figure known on that day.

    Known on day d: GDP rows with a vintage on or before d and a usable
    value; the latest GDP date wins, then the latest vintage, load time and
    value.  Of all rows of one vintage only the best goes on.  Market days and GDP vintages are merged into one time line per
    region and a running maximum carries the best known figure forward (an
    as-of join without comparing all pairs).
    """
    pairs = region_pairs(catalog)
    market = _market(market_knots, pairs).select(
        "region", F.col("date").alias("_t"), F.lit(1).alias("_kind"), "market_value",
        F.lit(None).cast("struct<gdp_date:date,vintage_date:date,loaded_at:timestamp_ntz,value:double>")
        .alias("_g"))
    gdp = (gdp_history.where(F.col("date").isNotNull() & F.col("vintage_date").isNotNull()
                             & ~is_missing(F.col("value")))
           .join(pairs.select("region", F.col("gdp_id").alias("series_id")), "series_id")
           .groupBy("region", F.col("vintage_date").alias("_t"))
           .agg(F.max(F.struct(F.col("date").alias("gdp_date"), "vintage_date", "loaded_at", "value")).alias("_g"))
           .select("region", "_t", F.lit(0).alias("_kind"), F.lit(None).cast("double").alias("market_value"), "_g"))
    line = market.unionByName(gdp)
    w = Window.partitionBy("region").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    known = line.withColumn("_known", F.max("_g").over(w)).where(
        (F.col("_kind") == 1) & F.col("_known").isNotNull())
    return known.select("region", F.col("_t").alias("date"), "market_value",
                        F.col("_known.gdp_date").alias("gdp_date"),
                        F.col("_known.value").alias("gdp_value"),
                        _ratio("market_value", "_known.value").alias("ratio"))


def _kind_knots(knots: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    ids = catalog.where(F.col("kind") == kind).select("series_id", "region")
    return knots.join(ids, "series_id")


def gdp_growth(knots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Growth of each GDP figure against the figure one quarter and one year earlier.

    The earlier figure is found by an equi-join on the date shifted by 3 and
    12 months, so a missing quarter gives NULL growth rather than a growth
    over a longer span.  Columns: region, series_id, date, value, qoq
    (fraction), qoq_annualized ((1 + qoq)^4 - 1), yoy.
    """
    gdp = _kind_knots(knots, catalog, GDP_KIND).select("region", "series_id", "date", "value")
    earlier = gdp.select("series_id", F.col("date").alias("_d"), F.col("value").alias("_v"))
    q = earlier.select("series_id", F.add_months("_d", 3).alias("date"), F.col("_v").alias("_q"))
    y = earlier.select("series_id", F.add_months("_d", 12).alias("date"), F.col("_v").alias("_y"))
    joined = gdp.join(q, ["series_id", "date"], "left").join(y, ["series_id", "date"], "left")
    qoq = F.col("value") / F.col("_q") - 1
    return joined.select("region", "series_id", "date", "value", qoq.alias("qoq"),
                         (F.pow(qoq + 1, 4) - 1).alias("qoq_annualized"),
                         (F.col("value") / F.col("_y") - 1).alias("yoy"))


def yield_policy_spread(knots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily spread of each region's ten-year bond yield over its policy rate.

    One row per region and date where both have a usable value.
    """
    bond = _kind_knots(knots, catalog, "bond_yield").select(
        "region", "date", F.col("value").alias("bond_yield"))
    policy = _kind_knots(knots, catalog, "policy_rate").select(
        "region", "date", F.col("value").alias("policy_rate"))
    joined = bond.join(policy, ["region", "date"])
    return joined.select("region", "date", "bond_yield", "policy_rate",
                         (F.col("bond_yield") - F.col("policy_rate")).alias("spread"))


def region_series(catalog: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """region, kind, series_id: one series for each region and kind, the smallest id of several."""
    return catalog.where(F.col("kind").isin(*kinds)).groupBy("region", "kind").agg(F.min("series_id").alias("series_id"))


def daily_panel(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """All indicators of a region side by side for every calendar day.

    Each series is interpolated linearly between its knots and has no value
    outside them.  Columns: region, date, then one for each of ``PANEL_KINDS``.
    """
    chosen = region_series(catalog, PANEL_KINDS)
    days = interp_linear(knots(history.join(chosen, "series_id", "left_semi"))).join(chosen, "series_id")
    return days.groupBy("region", "date").agg(*(F.max(F.when(F.col("kind") == k, F.col("value"))).alias(k) for k in PANEL_KINDS))


def recessions(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Runs of two or more quarters of falling GDP, with the fall of GDP and of the market.

    GDP falls in a quarter if it is below the quarter before; a missing
    quarter ends a run.  The market is reduced to quarters before it meets
    the recessions, so the join has a few hundred rows a region at most.
    """
    chosen = region_series(catalog, (MARKET_KIND, GDP_KIND))
    found = knots(history.join(chosen, "series_id", "left_semi")).join(chosen, "series_id")
    quarter = F.trunc("date", "quarter")
    by_date = Window.partitionBy("region").orderBy("date")
    gdp = found.where((F.col("kind") == GDP_KIND) & (F.col("date") == quarter)).select(
        "region", "date", "value", F.lag("value").over(by_date).alias("_before"), F.lag("date").over(by_date).alias("_previous"))
    falls = gdp.where((F.col("_previous") == F.add_months("date", -3)) & (F.col("value") < F.col("_before")))
    # Falling quarters in a row share their distance to their own row number.
    count = F.year("date") * 4 + F.quarter("date")
    runs = (falls.withColumn("_run", count - F.row_number().over(by_date)).groupBy("region", "_run")
            .agg(F.min("date").alias("first_quarter"), F.max("date").alias("last_quarter"),
                 F.count(F.lit(1)).cast("int").alias("n_quarters"),
                 (F.max_by("value", "date") / F.min_by("_before", "date") - 1).alias("gdp_change"))
            .where(F.col("n_quarters") >= 2).drop("_run"))
    market = (found.where(F.col("kind") == MARKET_KIND).groupBy("region", quarter.alias("_quarter"))
              .agg(F.min("value").alias("_low"), F.max_by("value", "date").alias("_close"))
              .withColumnRenamed("region", "_region"))
    joined = runs.join(market, (F.col("region") == F.col("_region")) & (F.col("_quarter") <= F.col("last_quarter")), "left")
    during = F.col("_quarter") >= F.col("first_quarter")
    change = F.min(F.when(during, F.col("_low"))) / F.max_by("_close", F.when(~during, F.col("_quarter"))) - 1
    return joined.groupBy("region", "first_quarter", "last_quarter", "n_quarters", "gdp_change").agg(change.alias("market_change"))


def standing_versions(history: DataFrame) -> DataFrame:
    """series_id, date, day and value: from which day on each version of an observation stands.

    Of several rows with one vintage the last loaded, then the largest counts.  A
    version of NULL, NaN or 0.0 withdraws the value: its ``value`` is NULL.
    """
    known = history.where("date is not null and vintage_date is not null")
    last = known.groupBy("series_id", "date", F.col("vintage_date").alias("day")).agg(F.max(F.struct("loaded_at", "value")).alias("_l"))
    return last.select("series_id", "date", "day", F.when(~is_missing(F.col("_l.value")), F.col("_l.value")).alias("value"))


def ratio_vintages(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """The market-to-GDP ratio of every market date as it stood at any time.

    A market date goes with the GDP of its quarter.  The versions of both are laid
    on one time line per date, where each day takes the last version of either,
    so versions never meet in pairs.  Columns: region, date, known_from, known_to
    (NULL if it still stands), market_value, gdp_value and ratio.
    """
    chosen = region_series(catalog, (MARKET_KIND, GDP_KIND))
    versions = standing_versions(history.join(chosen, "series_id", "left_semi")).join(chosen, "series_id")
    version = F.struct("value")
    market = versions.where(F.col("kind") == MARKET_KIND).select("region", "date", "day", version.alias("m"))
    gdp = versions.where((F.col("kind") == GDP_KIND) & (F.col("date") == F.trunc("date", "quarter"))).select(
        "region", F.col("date").alias("_quarter"), "day", version.alias("g"))
    dates = market.select("region", "date", F.trunc("date", "quarter").alias("_quarter")).distinct()
    changes = market.unionByName(dates.join(gdp, ["region", "_quarter"]).drop("_quarter"), allowMissingColumns=True)
    changes = changes.groupBy("region", "date", "day").agg(F.max("m").alias("m"), F.max("g").alias("g"))

    line = Window.partitionBy("region", "date").orderBy("day")
    both = F.struct(F.last("m", True).over(line)["value"].alias("market"), F.last("g", True).over(line)["value"].alias("gdp"))
    stands = changes.select("region", "date", "day", both.alias("s")).withColumn("s", F.when(F.expr("s.market is not null and s.gdp is not null"), F.col("s")))
    runs = stands.withColumn("_before", F.lag("s").over(line)).where(~F.col("s").eqNullSafe(F.col("_before")))
    runs = runs.withColumn("known_to", F.date_sub(F.lead("day").over(line), 1)).where("s is not null")
    return runs.select("region", "date", F.col("day").alias("known_from"), "known_to", F.col("s.market").alias("market_value"),
                       F.col("s.gdp").alias("gdp_value"), (F.col("s.market") / F.col("s.gdp")).alias("ratio"))


def valuation(market_knots: DataFrame, gdp_history: DataFrame, catalog: DataFrame) -> DataFrame:
    """How dear the market is on each day, against all earlier days.

    The ratio uses the GDP known on that day, and it is ranked among earlier days
    only, so later data never change a row.  A region has one row per market day,
    which bounds what one task ranks.  Columns: region, date, ratio, n_before
    (earlier days), n_below (those with a smaller ratio) and percentile.
    """
    chosen = region_series(catalog, (MARKET_KIND, GDP_KIND))
    ratios = point_in_time_ratio(market_knots, gdp_history, catalog.join(chosen, "series_id", "left_semi")).select("region", "date", "ratio")

    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        rows, seen, below = rows.sort_values("date"), [], []
        for ratio in rows["ratio"].tolist():
            below.append(bisect_left(seen, ratio))
            insort(seen, ratio)
        return rows.assign(n_before=range(len(rows)), n_below=below)

    ranked = ratios.groupBy("region").applyInPandas(rank, "region string, date date, ratio double, n_before long, n_below long")
    return ranked.withColumn("percentile", F.try_divide(100.0 * F.col("n_below"), F.col("n_before")))
