"""Jobs about customers: quotas that break a territory's plan down, and the bridge of revenue over the prior year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY, cents, money, zero_money
from ledgerlens.operators.current import current_sales_in
from ledgerlens.operators.ranking import placed
from ledgerlens.operators.variance import sum_by
from ledgerlens.sources.star import star_scan
from ledgerlens.sources.tables import table_load
from ledgerlens.sources.workspace import run_dir

_WIDE = "decimal(38,0)"


def largest_remainder(shares: DataFrame, group: str, member: str, weight: str, total: str) -> DataFrame:
    """Adds ``part``: the money ``total`` of each group split in proportion to ``weight``, exact to the cent.

    Everyone gets their share cut down to whole cents. The cents left over go one
    each to the largest cut-off fractions, ties to the smaller ``member``. Fractions
    of one group share a denominator, so their numerators are compared, as integers.
    Members are placed over all tasks, however many a group has. Weights and totals
    are positive money, and ``member`` is unique in its group.
    """
    sums = shares.groupBy(F.col(group).alias("_g")).agg(F.sum(cents(weight)).cast(_WIDE).alias("_whole"))
    amount = (cents(total) * cents(weight)).cast(_WIDE)
    cut = (shares.join(sums, F.col(group) == F.col("_g")).drop("_g").withColumn("_rest", F.pmod(amount, "_whole").cast(_WIDE))
           .withColumn("_cents", ((amount - F.col("_rest")) / F.col("_whole")).cast("bigint")).withColumn("_less", -F.col("_rest")))
    given = cut.groupBy(F.col(group).alias("_g")).agg((F.first(cents(total)) - F.sum("_cents")).cast("bigint").alias("_left"))
    ranked = placed(cut, group, ["_less", member]).join(given, F.col(group) == F.col("_g"))
    part = (F.col("_cents") + F.when(F.col("place") < F.col("_left"), 1).otherwise(0)).cast("decimal(20,0)") / F.lit(100)
    return ranked.withColumn("part", part.cast(MONEY)).drop("_g", "_whole", "_rest", "_cents", "_less", "_left", "place", "n")


def customer_quota_allocation(spark: SparkSession, root: str, year: int = 2025, out_dir: str | None = None) -> DataFrame:
    """Store each customer's quota: the territory's plan in proportion to last year's revenue.

    Only customers and territories with a positive sum take part. A planned territory
    without such customers keeps its plan in one row without customer.
    """
    star, pair = star_scan(spark, root), ["region_id", "customer_id"]
    plans = sum_by(star.budget_revenue.filter(F.col("year") == year).withColumnRenamed("budgeted_revenue", "plan"), ["region_id"], ["plan"]).filter("plan > 0")
    sold = current_sales_in(star.fact_sales, [year - 1], [*pair, "net_revenue"]).withColumnRenamed("net_revenue", "base_revenue")
    base = sum_by(sold, pair, ["base_revenue"]).filter("base_revenue > 0").join(plans, "region_id")
    work = run_dir(spark, "customer_quota_allocation")
    table_load(base, f"{work}/base")
    base = spark.read.parquet(f"{work}/base")
    quotas = largest_remainder(base, "region_id", "customer_id", "base_revenue", "plan").select(*pair, "base_revenue", F.col("part").alias("quota"))
    alone = plans.join(base.select("region_id").distinct(), "region_id", "left_anti")
    alone = alone.select("region_id", F.lit(None).cast("bigint").alias("customer_id"), zero_money().alias("base_revenue"), F.col("plan").alias("quota"))
    return spark.read.parquet(table_load(quotas.unionByName(alone), out_dir or f"{work}/quotas"))


def customer_revenue_bridge(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Each territory's revenue change over the prior year by new, lost, retained and moved customers.

    A customer's presence elsewhere follows from the number of territories with lines
    of theirs in a year, counted over their few territory rows; sales are not joined with themselves.
    """
    sold = current_sales_in(star_scan(spark, root).fact_sales, [year - 1, year], ["region_id", "customer_id", "net_revenue"])

    def net(of: int) -> Column:
        return money(F.sum(F.when(F.col("year") == of, F.col("net_revenue"))))

    cells = sold.groupBy("customer_id", "region_id").agg(net(year - 1).alias("prior"), net(year).alias("current"))
    anywhere = Window.partitionBy("customer_id")
    before, now = F.col("prior").isNotNull(), F.col("current").isNotNull()
    movement = (F.when(before & now, "retained")
                .when(now, F.when(F.col("prior_places") > 0, "moved_in").otherwise("new"))
                .otherwise(F.when(F.col("current_places") > 0, "moved_out").otherwise("lost")))
    moved = cells.withColumns({"prior_places": F.count("prior").over(anywhere), "current_places": F.count("current").over(anywhere)})
    sums = moved.groupBy("region_id", movement.alias("movement")).agg(
        F.count(F.lit(1)).alias("customers"), *(money(F.coalesce(F.sum(c), zero_money())).alias(f"{c}_revenue") for c in ("prior", "current")))
    return sums.withColumn("change", money(F.col("current_revenue") - F.col("prior_revenue")))


_CURRENT = """
WITH cur AS (SELECT *, date_key // 10000 AS year FROM fact_sales
             QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)"""

CUSTOMER_QUOTA_ALLOCATION_SQL = _CURRENT + """,
p AS (SELECT region_id, sum(budgeted_revenue) AS plan FROM budget_revenue WHERE year = 2025 GROUP BY region_id HAVING sum(budgeted_revenue) > 0),
b AS (SELECT region_id, customer_id, sum(net_revenue) AS base FROM cur WHERE year = 2024 GROUP BY ALL HAVING sum(net_revenue) > 0),
x AS (SELECT region_id, customer_id, base, CAST(plan * 100 AS HUGEINT) AS plan, CAST(base * 100 AS HUGEINT) AS w,
             CAST(sum(base) OVER (PARTITION BY region_id) * 100 AS HUGEINT) AS total FROM b JOIN p USING (region_id)),
f AS (SELECT *, (plan * w) // total AS whole, (plan * w) % total AS rest FROM x),
g AS (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY rest DESC, customer_id) AS place,
             plan - sum(whole) OVER (PARTITION BY region_id) AS spare FROM f)
SELECT region_id, customer_id, CAST(base AS DECIMAL(18,2)) AS base_revenue,
       CAST(CAST(whole + CASE WHEN place <= spare THEN 1 ELSE 0 END AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS quota FROM g
UNION ALL
SELECT region_id, NULL, 0.00, plan FROM p WHERE region_id NOT IN (SELECT region_id FROM b)"""

CUSTOMER_REVENUE_BRIDGE_SQL = _CURRENT + """,
c AS (SELECT customer_id, region_id, count_if(year = 2024) AS a, count_if(year = 2025) AS b,
             coalesce(sum(net_revenue) FILTER (year = 2024), 0) AS p, coalesce(sum(net_revenue) FILTER (year = 2025), 0) AS n
      FROM cur WHERE year IN (2024, 2025) GROUP BY ALL),
m AS (SELECT region_id, p, n, CASE
        WHEN a > 0 AND b > 0 THEN 'retained'
        WHEN b > 0 THEN CASE WHEN EXISTS (SELECT 1 FROM c o WHERE o.customer_id = c.customer_id AND o.region_id <> c.region_id AND o.a > 0)
                             THEN 'moved_in' ELSE 'new' END
        WHEN EXISTS (SELECT 1 FROM c o WHERE o.customer_id = c.customer_id AND o.region_id <> c.region_id AND o.b > 0) THEN 'moved_out'
        ELSE 'lost' END AS movement FROM c)
SELECT region_id, movement, count(*) AS customers, CAST(sum(p) AS DECIMAL(18,2)) AS prior_revenue,
       CAST(sum(n) AS DECIMAL(18,2)) AS current_revenue, CAST(sum(n) - sum(p) AS DECIMAL(18,2)) AS change
FROM m GROUP BY ALL"""
