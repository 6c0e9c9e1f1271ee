"""Jobs over the daily price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import full_match
from keelson.session import work_dir
from keelson.sinks import write_documents
from keelson.sources.text import read_csv_glob
from keelson.tables import read_table

PRICE_COLUMNS = [
    "exchange",
    "stock_symbol",
    "date",
    "stock_price_open",
    "stock_price_high",
    "stock_price_low",
    "stock_price_close",
    "stock_volume",
    "stock_price_adj_close",
]


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_prices")


def price_value(col: str):
    """A price field as a double when it reads as a non-negative decimal number, else null."""
    c = F.col(col)
    return F.when(c.rlike(r"^\s*[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"), c.try_cast("double"))


def store_prices_as_documents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export every price row as one JSON document with its nine text fields, verbatim."""
    out = target or work_dir(spark, "price-documents")
    write_documents(prices(spark, data_dir).select(*PRICE_COLUMNS), out)
    schema = ", ".join(f"{c} string" for c in PRICE_COLUMNS)
    return spark.read.schema(schema).json(out)


def daily_price_documents_by_symbol(
    spark: SparkSession, data_dir: str, csv_glob: str | None = None, target: str | None = None
) -> DataFrame:
    """Export one JSON document per symbol and month with that month's daily rows, by date.

    ``csv_glob`` names price files (without a header line) to read instead of the table. A
    document holds a month's trading days and their repeats, so its size is bounded by the calendar.
    """
    text = ", ".join(f"{c} string" for c in PRICE_COLUMNS)
    rows = read_csv_glob(spark, csv_glob, text) if csv_glob else prices(spark, data_dir)
    fields = [c for c in PRICE_COLUMNS if c != "stock_symbol"]
    by_date = F.array_sort(F.collect_list(F.struct("date", *(c for c in fields if c != "date"))))
    documents = rows.groupBy("stock_symbol", F.substring("date", 1, 7).alias("month")).agg(
        F.transform(by_date, lambda day: F.struct(*(day[c].alias(c) for c in fields))).alias("days")
    )
    out = target or work_dir(spark, "monthly-price-documents")
    write_documents(documents, out)
    return spark.read.schema(documents.schema).json(out)


def monthly_price_range_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and month: trading days, lowest low, highest high and mean close.

    Repeated (symbol, date) rows are exact copies, so a first aggregation keeps one value set
    per day (duplicates collapse map-side) before the monthly aggregation.
    """
    p = prices(spark, data_dir)
    daily = p.groupBy("stock_symbol", "date").agg(
        F.min(price_value("stock_price_low")).alias("low"),
        F.max(price_value("stock_price_high")).alias("high"),
        F.first(price_value("stock_price_close"), ignorenulls=True).alias("close"),
    )
    return daily.groupBy("stock_symbol", F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.avg("close").cast("double").alias("avg_close"),
    )


def stock_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: days with a price, total return, volatility of daily returns and deepest fall.

    Prices are adjusted closes above 0; other days are skipped. A symbol has one row per trading
    day once repeats are gone, so its series is bounded by the calendar.
    """
    price = F.when(full_match("stock_price_adj_close", r"[0-9]+(\.[0-9]+)?"), F.col("stock_price_adj_close").try_cast("double"))
    daily = prices(spark, data_dir).select("stock_symbol", "date", price.alias("price")).where("price > 0")
    daily = daily.groupBy("stock_symbol", "date").agg(F.max("price").alias("price"))
    by_date = Window.partitionBy("stock_symbol").orderBy("date")
    series = daily.select(
        "stock_symbol", "date", "price", (F.col("price") / F.lag("price").over(by_date) - 1).alias("daily_return"),
        (1 - F.col("price") / F.max("price").over(by_date)).alias("drawdown"),
    )
    return series.groupBy("stock_symbol").agg(
        F.count("*").alias("days"), (F.max_by("price", "date") / F.min_by("price", "date") - 1).alias("total_return"),
        F.when(F.count("daily_return") > 1, F.stddev_samp("daily_return")).alias("volatility"), F.max("drawdown").alias("max_drawdown"),
    )


STOCK_RISK_SUMMARY_SQL = """
WITH p AS (
  SELECT DISTINCT stock_symbol, date, CAST(stock_price_adj_close AS DOUBLE) AS price FROM daily_prices
  WHERE regexp_full_match(stock_price_adj_close, '[0-9]+(\\.[0-9]+)?') AND TRY_CAST(stock_price_adj_close AS DOUBLE) > 0),
s AS (SELECT *, price / lag(price) OVER w - 1 AS r, 1 - price / max(price) OVER w AS fall
      FROM p WINDOW w AS (PARTITION BY stock_symbol ORDER BY date))
SELECT stock_symbol, count(*) AS days, arg_max(price, date) / arg_min(price, date) - 1 AS total_return,
  stddev_samp(r) AS volatility, max(fall) AS max_drawdown
FROM s GROUP BY stock_symbol
"""

MONTHLY_PRICE_RANGE_BY_SYMBOL_SQL = """
WITH v AS (
  SELECT DISTINCT stock_symbol, date,
    CASE WHEN regexp_full_match(stock_price_low, '\\s*[+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
         THEN TRY_CAST(trim(stock_price_low) AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(stock_price_high, '\\s*[+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
         THEN TRY_CAST(trim(stock_price_high) AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(stock_price_close, '\\s*[+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
         THEN TRY_CAST(trim(stock_price_close) AS DOUBLE) END AS close
  FROM daily_prices
)
SELECT stock_symbol, substr(date, 1, 7) AS month, count(DISTINCT date) AS days,
       min(low) AS low, max(high) AS high, avg(close) AS avg_close
FROM v GROUP BY stock_symbol, substr(date, 1, 7)
"""

_DAY_SQL = ", ".join(f"{c} := {c}" for c in PRICE_COLUMNS if c != "stock_symbol")
DAILY_PRICE_DOCUMENTS_BY_SYMBOL_SQL = f"""
SELECT stock_symbol, substr(date, 1, 7) AS month, list(struct_pack({_DAY_SQL}) ORDER BY date) AS days
FROM daily_prices GROUP BY stock_symbol, substr(date, 1, 7)
"""

STORE_PRICES_AS_DOCUMENTS_SQL = f"SELECT {', '.join(PRICE_COLUMNS)} FROM daily_prices"
