"""Jobs over the currency pair list and provider rate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroseries.operators import fx
from macroseries.plans.tables import write_parquet
from macroseries.session import run_folder, shared_dir
from macroseries.sources.tables import read_table

# Listed pairs and each provider's latest non-NULL rate per pair and day.
_FX_CTE = r"""
listed AS (
  SELECT DISTINCT upper(trim(base)) AS base, upper(q) AS quote
  FROM (SELECT base, unnest(regexp_split_to_array(with_pairs, '\s+')) AS q FROM fx_pairs)
  WHERE q <> '' AND upper(q) <> upper(trim(base))),
flat AS (
  SELECT provider, upper(base) AS base, upper(e.quote) AS quote, last_update, received_at, e.rate AS rate
  FROM (SELECT *, unnest(rates) AS e FROM fx_rates)),
latest AS (
  SELECT provider, base, quote, last_update, rate, received_at FROM (
    SELECT f.*, row_number() OVER (PARTITION BY provider, base, quote, last_update
                                   ORDER BY received_at DESC, rate DESC) AS rn
    FROM flat f SEMI JOIN listed l ON f.base = l.base AND f.quote = l.quote
    WHERE f.rate IS NOT NULL) WHERE rn = 1)
"""
FX_PAIR_LIST_SQL = f"WITH {_FX_CTE} SELECT base, quote FROM listed"
FX_RATES_FLATTEN_SQL = """
SELECT DISTINCT provider, base, e.quote AS quote, last_update, e.rate AS rate
FROM (SELECT *, unnest(rates) AS e FROM fx_rates)"""
FX_RATES_LOAD_SQL = f"WITH {_FX_CTE} SELECT * FROM latest"
FX_INVERSE_SQL = f"""
WITH {_FX_CTE}
SELECT a.provider, a.last_update, a.base AS code_a, a.quote AS code_b,
       a.rate * b.rate AS product, abs(a.rate * b.rate - 1) AS deviation
FROM latest a JOIN latest b ON a.provider = b.provider AND a.last_update = b.last_update
 AND a.base = b.quote AND a.quote = b.base
WHERE a.base < a.quote"""
FX_CROSS_SQL = f"""
WITH {_FX_CTE},
paths AS (
  SELECT r1.provider, r1.last_update, r1.base, r2.quote, r1.rate * r2.rate AS implied
  FROM latest r1 JOIN latest r2 ON r1.provider = r2.provider AND r1.last_update = r2.last_update
   AND r1.quote = r2.base
  WHERE r1.base <> r2.quote)
SELECT d.provider, d.last_update, d.base, d.quote, d.rate AS direct_rate, count(*) AS n_paths,
       min(p.implied) AS min_implied, max(p.implied) AS max_implied
FROM latest d JOIN paths p ON d.provider = p.provider AND d.last_update = p.last_update
 AND d.base = p.base AND d.quote = p.quote
GROUP BY 1, 2, 3, 4, 5"""
FX_RATE_SERIES_SQL = f"""
WITH {_FX_CTE}
SELECT base || quote AS series_id, last_update AS date, avg(rate) AS value, count(*) AS n_providers
FROM latest GROUP BY base, quote, last_update"""


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_pairs")


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_rates")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.latest_rates(_rates(spark, data_dir), _pairs(spark, data_dir))


def _latest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-rate table, materialized once for jobs that join it with itself.

    One row per provider, pair and day; checkpointing it spares each join
    side from recomputing the de-duplication of the raw records.
    """
    shared_dir(spark)
    return _latest(spark, data_dir).checkpoint()


def fx_pair_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed currency pair."""
    return fx.pair_list(_pairs(spark, data_dir))


def fx_rates_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flat rate rows of the nested records."""
    return fx.flatten_rates(_rates(spark, data_dir))


def load_rates(rates: DataFrame, pairs: DataFrame, location: str) -> DataFrame:
    """Write the flat rate table (latest correction, listed pairs) to
    ``location``/rates and unlisted entries to ``location``/unlisted."""
    write_parquet(fx.unlisted_entries(rates, pairs), f"{location}/unlisted")
    write_parquet(fx.latest_rates(rates, pairs), f"{location}/rates")
    return rates.sparkSession.read.parquet(f"{location}/rates")


def fx_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate records loaded into a flat table of one rate per provider, pair and day."""
    return load_rates(_rates(spark, data_dir), _pairs(spark, data_dir), run_folder(spark, "fx_rates"))


def fx_inverse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of each rate with its inverse, per provider and day."""
    return fx.inverse_check(_latest_once(spark, data_dir))


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct rates against rates implied through third currencies."""
    return fx.cross_rates(_latest_once(spark, data_dir))


def fx_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily observation series per currency pair, averaging providers."""
    return fx.rate_series(_latest(spark, data_dir))


def fx_gaining_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which changing money round in a circle at one provider's rates would gain."""
    return fx.gaining_trips(fx.latest_rates(read_table(spark, data_dir, "fx_rates"), read_table(spark, data_dir, "fx_pairs")))
