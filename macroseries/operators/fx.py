"""Currency pairs and provider rates.

Rate records hold one base currency and an array of (quote, rate) entries.
Every record arrives twice and some get a later correction.  The number of
currencies is small and fixed, so joins over (provider, day, currency)
have a fan-out bounded by the currency count, never by the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A round trip gains if it multiplies the money by more than this.
NO_GAIN = 1.000000001


def pair_list(pairs: DataFrame) -> DataFrame:
    """One row per listed (base, quote): lists split on runs of white space,
    empty tokens dropped, codes upper-cased, self pairs and repeats removed."""
    tokens = F.filter(F.split(F.col("with_pairs"), r"\s+"), lambda t: t != F.lit(""))
    return (pairs.select(F.upper(F.trim("base")).alias("base"), F.explode(tokens).alias("quote"))
            .select("base", F.upper("quote").alias("quote"))
            .where(F.col("base") != F.col("quote"))
            .dropDuplicates(["base", "quote"]))


def flatten_rates(rates: DataFrame) -> DataFrame:
    """Distinct (provider, base, quote, last_update, rate) rows of the records,
    codes as stored; repeated deliveries collapse, corrections stay."""
    entries = rates.select("provider", "base", "last_update", F.explode("rates").alias("_e"))
    return (entries.select("provider", "base", F.col("_e.quote").alias("quote"), "last_update",
                           F.col("_e.rate").alias("rate"))
            .dropDuplicates())


def latest_rates(rates: DataFrame, pairs: DataFrame) -> DataFrame:
    """One rate per (provider, base, quote, last_update): the non-NULL rate of
    the latest received record, for listed pairs only; codes upper-cased.

    Columns: provider, base, quote, last_update, rate, received_at.
    """
    listed = pair_list(pairs)
    entries = rates.select("provider", F.upper("base").alias("base"), "last_update", "received_at",
                           F.explode("rates").alias("_e"))
    flat = entries.select("provider", "base", F.upper(F.col("_e.quote")).alias("quote"),
                          "last_update", "received_at", F.col("_e.rate").alias("rate"))
    kept = flat.where(F.col("rate").isNotNull()).join(listed, ["base", "quote"], "left_semi")
    best = kept.groupBy("provider", "base", "quote", "last_update").agg(
        F.max(F.struct("received_at", "rate")).alias("_b"))
    return best.select("provider", "base", "quote", "last_update", F.col("_b.rate").alias("rate"),
                       F.col("_b.received_at").alias("received_at"))


def unlisted_entries(rates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rate entries whose pair is not listed, set aside for inspection."""
    entries = rates.select("provider", F.upper("base").alias("base"), "last_update", "received_at",
                           F.explode("rates").alias("_e"))
    flat = entries.select("provider", "base", F.upper(F.col("_e.quote")).alias("quote"),
                          "last_update", "received_at", F.col("_e.rate").alias("rate"))
    return flat.join(pair_list(pairs), ["base", "quote"], "left_anti")


def inverse_check(latest: DataFrame) -> DataFrame:
    """rate(a, b) * rate(b, a) and its distance from one, for pairs quoted both ways."""
    ab = latest.select("provider", "last_update", F.col("base").alias("code_a"),
                       F.col("quote").alias("code_b"), F.col("rate").alias("_ab"))
    ba = latest.select("provider", "last_update", F.col("quote").alias("code_a"),
                       F.col("base").alias("code_b"), F.col("rate").alias("_ba"))
    both = ab.where(F.col("code_a") < F.col("code_b")).join(ba, ["provider", "last_update", "code_a", "code_b"])
    product = F.col("_ab") * F.col("_ba")
    return both.select("provider", "last_update", "code_a", "code_b", product.alias("product"),
                       F.abs(product - 1).alias("deviation"))


def cross_rates(latest: DataFrame) -> DataFrame:
    """Each direct rate against the rates implied through a third currency."""
    first = latest.select("provider", "last_update", F.col("base"), F.col("quote").alias("_via"),
                          F.col("rate").alias("_r1"))
    second = latest.select("provider", "last_update", F.col("base").alias("_via"), F.col("quote"),
                           F.col("rate").alias("_r2"))
    paths = (first.join(second, ["provider", "last_update", "_via"])
             .where(F.col("base") != F.col("quote"))
             .select("provider", "last_update", "base", "quote", (F.col("_r1") * F.col("_r2")).alias("_implied")))
    implied = paths.groupBy("provider", "last_update", "base", "quote").agg(
        F.count(F.lit(1)).alias("n_paths"), F.min("_implied").alias("min_implied"),
        F.max("_implied").alias("max_implied"))
    direct = latest.select("provider", "last_update", "base", "quote", F.col("rate").alias("direct_rate"))
    return direct.join(implied, ["provider", "last_update", "base", "quote"]).select(
        "provider", "last_update", "base", "quote", "direct_rate", "n_paths", "min_implied", "max_implied")


def rate_series(latest: DataFrame) -> DataFrame:
    """Daily observation series per currency pair, averaging providers."""
    return (latest.groupBy("base", "quote", "last_update")
            .agg(F.avg("rate").alias("value"), F.count(F.lit(1)).alias("n_providers"))
            .select(F.concat("base", "quote").alias("series_id"), F.col("last_update").alias("date"),
                    "value", "n_providers"))


def gaining_trip(rates: np.ndarray) -> list[int] | None:
    """The shortest round trip that gains, or None.

    ``rates`` holds what one unit of the row's currency buys of the column's (0
    if it can't be changed).  The best way between all currencies is relaxed one
    step at a time.  The first trip found in this way passes no currency twice,
    as otherwise a part of it would have gained before.
    """
    n, best, ways = len(rates), rates, []
    for _ in range(n - 1):
        longer = best[:, :, None] * rates
        ways.append(longer.argmax(axis=1))
        best = longer.max(axis=1)
        for start in np.flatnonzero(best.diagonal() > NO_GAIN).tolist():
            path = [start]
            for way in reversed(ways):
                path.append(int(way[start, path[-1]]))
            if len(set(path)) == len(path):
                return [start, *path[:0:-1], start]
    return None


def gaining_trips(latest: DataFrame) -> DataFrame:
    """Days on which a provider's rates let a round trip of any length gain.

    Takes one rate per (provider, base, quote, last_update); a day holds at most
    one for each listed pair.  Columns: provider, last_update, path (codes, the
    first one again at the end) and product.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        codes, where = np.unique(np.concatenate([rows["base"], rows["quote"]]), return_inverse=True)
        rates = np.zeros((len(codes), len(codes)))
        rates[where[: len(rows)], where[len(rows) :]] = rows["rate"]
        trip = gaining_trip(rates)
        found = [] if trip is None else [(rows["provider"].iloc[0], rows["last_update"].iloc[0], [codes[k] for k in trip], float(rates[trip[:-1], trip[1:]].prod()))]
        return pd.DataFrame(found, columns=["provider", "last_update", "path", "product"])

    usable = latest.where("rate > 0 and not isnan(rate)").select("provider", "base", "quote", "last_update", "rate")
    return usable.groupBy("provider", "last_update").applyInPandas(search, "provider string, last_update date, path array<string>, product double")
