"""A sales fact to share: real proportions, invented transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import key_month, key_year
from ledgerlens.operators.current import latest_by_key
from ledgerlens.operators.planning import line_economics, text_draw, weighted_pick
from ledgerlens.plans.jobs import CHANNEL_DISCOUNT_RATES
from ledgerlens.sources.star import star_scan
from ledgerlens.sources.tables import table_load
from ledgerlens.sources.workspace import run_dir

#: Smallest quantity and number of quantities of a channel's lines; other channels sell 1 to 3.
QUANTITIES = {1: (1, 4), 3: (5, 46)}


def synthetic_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """As many lines as ``sales`` has, drawn by its weights.

    Month and product follow the mix of all sales. Territory and channel follow the mix
    of the year that was drawn for the line, so that a shift between years is kept.
    ``sales`` has one row for each current transaction, with year and month.
    """
    mix = sales.groupBy("year", "month", "region_id", "channel_id", "product_id").agg(F.count(F.lit(1)).alias("weight"))
    work = run_dir(sales.sparkSession, "sales_mix")
    mix = sales.sparkSession.read.parquet(table_load(mix, work))

    def weights(*columns: str) -> DataFrame:
        return mix.groupBy(*columns).agg(F.sum("weight").alias("weight"))

    size = mix.agg(F.sum("weight")).first()[0] or 0
    key = F.col("transaction_id")
    lines = sales.sparkSession.range(1, size + 1).withColumnRenamed("id", "transaction_id")
    if size:
        lines = weighted_pick(lines, text_draw("month", key), weights("year", "month"), ["year", "month"])
        lines = weighted_pick(lines, text_draw("product", key), weights("product_id"), ["product_id"])
        for name in ("region", "channel"):
            lines = weighted_pick(lines, text_draw(name, key), weights("year", f"{name}_id"), [f"{name}_id"], given=["year"])
    else:
        lines = lines.join(mix.drop("weight"), F.lit(False))
    drawn, quantity = text_draw("quantity", key), 1 + F.pmod(text_draw("quantity", key), F.lit(3))
    for channel, (least, many) in QUANTITIES.items():
        quantity = F.when(F.col("channel_id") == channel, least + F.pmod(drawn, F.lit(many))).otherwise(quantity)
    day = 1 + F.pmod(text_draw("day", key), F.lit(28))
    dated = lines.withColumn("date_key", (F.col("year") * 10000 + F.col("month") * 100 + day).cast("int")).withColumn("quantity", quantity.cast("bigint"))
    return line_economics(dated, products, CHANNEL_DISCOUNT_RATES, keep=["date_key", "product_id", "region_id", "channel_id"])


def synthetic_sales(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store a synthetic fact of the size of the current sales of known products."""
    star = star_scan(spark, root)
    current = latest_by_key(star.fact_sales, "transaction_id", "loaded_at", ["date_key", "product_id", "region_id", "channel_id"])
    known = current.join(star.dim_product.select("product_id"), "product_id", "left_semi").withColumns({"year": key_year(), "month": key_month()})
    fact = synthetic_lines(known, star.dim_product)
    fact = fact.select("transaction_id", "date_key", "product_id", "region_id", "channel_id", "quantity", "unit_price", "unit_cost",
                       "gross_revenue", "discount_amt", "net_revenue", "total_cost", "gross_profit")
    return spark.read.schema(fact.schema).parquet(table_load(fact, out_dir or run_dir(spark, "synthetic_sales")))


def _pick(name: str, members: str, given: str = "") -> str:
    group = f"PARTITION BY {given}" if given else ""
    columns = f"{given}, {members}" if given else members
    return f"""
{name}_w AS (SELECT {columns}, count(*) AS w FROM k GROUP BY ALL),
{name}_r AS (SELECT *, CAST(sum(w) OVER ({group} ORDER BY {members} ROWS UNBOUNDED PRECEDING) AS BIGINT) AS hi,
             CAST(sum(w) OVER ({group}) AS BIGINT) AS total FROM {name}_w)"""


def _draw(name: str) -> str:
    return f"CAST('0x' || substr(md5('{name}:' || i), 1, 15) AS BIGINT)"


SYNTHETIC_SALES_SQL = f"""
WITH k AS (SELECT date_key // 10000 AS year, (date_key // 100) % 100 AS month, product_id, region_id, channel_id FROM (
             SELECT * FROM fact_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
           WHERE product_id IN (SELECT product_id FROM dim_product)),
{_pick('month', 'year, month')},{_pick('product', 'product_id')},{_pick('region', 'region_id', 'year')},{_pick('channel', 'channel_id', 'year')},
n AS (SELECT unnest(range(1, (SELECT count(*) FROM k) + 1)) AS i),
a AS (SELECT i, m.year, m.month FROM n JOIN month_r m ON {_draw('month')} % total >= hi - w AND {_draw('month')} % total < hi),
b AS (SELECT a.*, product_id FROM a JOIN product_r p ON {_draw('product')} % total >= hi - w AND {_draw('product')} % total < hi),
c AS (SELECT b.*, region_id FROM b JOIN region_r r ON r.year = b.year AND {_draw('region')} % total >= hi - w AND {_draw('region')} % total < hi),
d AS (SELECT c.*, channel_id FROM c JOIN channel_r r ON r.year = c.year AND {_draw('channel')} % total >= hi - w AND {_draw('channel')} % total < hi),
q AS (SELECT d.*, unit_price, unit_cost, CASE channel_id WHEN 1 THEN 1 + {_draw('quantity')} % 4 WHEN 3 THEN 5 + {_draw('quantity')} % 46
                                         ELSE 1 + {_draw('quantity')} % 3 END AS quantity,
             CASE channel_id WHEN 1 THEN 0.03 WHEN 2 THEN 0.03 WHEN 3 THEN 0.13 WHEN 4 THEN 0.05 ELSE 0 END AS rate
      FROM d JOIN dim_product USING (product_id)),
g AS (SELECT *, CAST(quantity * unit_price AS DECIMAL(18,2)) AS gross, CAST(quantity * unit_cost AS DECIMAL(18,2)) AS cost FROM q),
e AS (SELECT *, CAST(round(gross * rate, 2) AS DECIMAL(18,2)) AS discount FROM g)
SELECT i AS transaction_id, CAST(year * 10000 + month * 100 + 1 + {_draw('day')} % 28 AS INTEGER) AS date_key, product_id, region_id, channel_id,
       quantity, unit_price, unit_cost, gross AS gross_revenue, discount AS discount_amt, CAST(gross - discount AS DECIMAL(18,2)) AS net_revenue,
       cost AS total_cost, CAST(gross - discount - cost AS DECIMAL(18,2)) AS gross_profit
FROM e"""
