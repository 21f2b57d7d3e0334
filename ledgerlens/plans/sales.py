"""Sales analyses: mix, segments, discounts, concentration, margins and load diagnostics.

The pattern throughout: reduce current lines to the smallest grain that still
answers the question (partial aggregation before the shuffle), then attach
labels. Hot keys — a key account holding a tenth of all lines — collapse in
the map-side partial aggregate, so no task receives a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money as M
from ledgerlens.functions.calendar import key_date, key_month, key_year
from ledgerlens.functions.labels import clean_segment
from ledgerlens.operators.current import current_customers, current_sales, current_sales_in
from ledgerlens.operators.grid import REVENUE_CELL, revenue_plan_cells
from ledgerlens.operators.ranking import top_k_per_group
from ledgerlens.plans import duckdb_sql as S
from ledgerlens.sources.star import star_scan

def sales_mix(spark: SparkSession, root: str) -> DataFrame:
    """Territory, channel and product-category shares of each year's revenue.

    Current lines are first summed per (year, region, channel, product); the
    three labelled views are stacked from that small table and aggregated once.
    """
    star = star_scan(spark, root)
    cur = current_sales(star.fact_sales, ["region_id", "channel_id", "product_id", "net_revenue"])
    cube = cur.groupBy("year", "region_id", "channel_id", "product_id").agg(
        F.sum("net_revenue").alias("rev"))
    labelled = (cube.join(star.dim_region.select("region_id", "region_name"), "region_id", "left")
                .join(star.dim_channel.select("channel_id", "channel_name"), "channel_id", "left")
                .join(star.dim_product.select("product_id", "category"), "product_id", "left"))
    unknown = F.lit("unknown")
    views = F.array(
        F.struct(F.lit("region").alias("dimension"), F.coalesce("region_name", unknown).alias("member")),
        F.struct(F.lit("channel").alias("dimension"), F.coalesce("channel_name", unknown).alias("member")),
        F.struct(F.lit("category").alias("dimension"), F.coalesce("category", unknown).alias("member")))
    stacked = labelled.select("year", "rev", F.inline(views))
    mix = stacked.groupBy("dimension", "year", "member").agg(M.money(F.sum("rev")).alias("revenue"))
    year_total = F.sum("revenue").over(Window.partitionBy("dimension", "year"))
    return mix.select("dimension", "year", "member", "revenue", M.share("revenue", year_total).alias("share"))


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and buying customers per year and current customer segment."""
    star = star_scan(spark, root)
    cur = current_sales(star.fact_sales, ["customer_id", "net_revenue"])
    per_customer = cur.groupBy("year", "customer_id").agg(F.sum("net_revenue").alias("rev"))
    customers = current_customers(star.dim_customer, ["segment"]).select("customer_id", "segment")
    seg = (per_customer.join(customers, "customer_id", "left")
           .withColumn("segment", clean_segment(F.col("segment"), F.lit("Unknown"))))
    out = seg.groupBy("year", "segment").agg(M.money(F.sum("rev")).alias("revenue"),
                                             F.count(F.lit(1)).alias("customers"))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return out.select("year", "segment", "revenue", "customers", M.share("revenue", year_total).alias("share"))


def discount_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Discount per channel and month in money and as a rate of gross revenue (NULL discount = 0)."""
    star = star_scan(spark, root)
    cur = current_sales(star.fact_sales, ["channel_id", "gross_revenue", "discount_amt"])
    per_id = cur.groupBy("year", "month", "channel_id").agg(
        F.sum("gross_revenue").alias("g"), F.sum(F.coalesce("discount_amt", M.zero_money())).alias("d"))
    named = per_id.join(star.dim_channel.select("channel_id", "channel_name"), "channel_id", "left").withColumn(
        "channel_name", F.coalesce("channel_name", F.lit("unknown")))
    out = named.groupBy("year", "month", "channel_name").agg(
        M.money(F.sum("g")).alias("gross"), M.money(F.sum("d")).alias("discount"))
    return out.withColumn("discount_rate", M.share("discount", "gross"))


def customer_concentration(spark: SparkSession, root: str, years: tuple[int, ...] = (2024, 2025),
                           k: int = 10) -> DataFrame:
    """The k customers with the most revenue per year, their share and cumulative share.

    Revenue per (year, customer) comes from a partial aggregation; the top k per
    year is taken by salted two-level ranking, so no task sorts a whole year of
    customers.
    """
    cur = current_sales_in(star_scan(spark, root).fact_sales, list(years), ["customer_id", "net_revenue"])
    per_customer = cur.groupBy("year", "customer_id").agg(M.money(F.sum("net_revenue")).alias("revenue"))
    totals = per_customer.groupBy("year").agg(F.sum("revenue").alias("_total"))
    top = top_k_per_group(per_customer, ["year"], [F.col("revenue").desc(), F.col("customer_id")], k,
                          member_key="customer_id")
    shared = top.join(totals, "year").withColumn("share", M.share("revenue", "_total"))
    running = Window.partitionBy("year").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return shared.select("year", "rank", "customer_id", "revenue", "share",
                         F.sum("share").over(running).alias("cumulative_share"))


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and gross margin by product category and month."""
    star = star_scan(spark, root)
    cur = current_sales(star.fact_sales, ["product_id", "net_revenue", "total_cost", "gross_profit"])
    per_product = cur.groupBy("year", "month", "product_id").agg(
        F.sum("net_revenue").alias("r"), F.sum("total_cost").alias("c"), F.sum("gross_profit").alias("p"))
    named = per_product.join(star.dim_product.select("product_id", "category"), "product_id", "left").withColumn(
        "category", F.coalesce("category", F.lit("unknown")))
    out = named.groupBy("year", "month", "category").agg(
        M.money(F.sum("r")).alias("revenue"), M.money(F.sum("c")).alias("cost"),
        M.money(F.sum("p")).alias("gross_profit"))
    return out.withColumn("gross_margin_pct", M.pct("gross_profit", "revenue"))


def active_customers_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per territory-month.

    Sketches merge map-side, so the cost is one small sketch per cell and
    partition whatever the number of customers.
    """
    cur = current_sales(star_scan(spark, root).fact_sales, ["region_id", "customer_id"])
    return cur.groupBy("region_id", "year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def load_history(fact: DataFrame) -> DataFrame:
    """Per transaction: its current line plus how many versions and exact copies were loaded.

    Copies collapse in the map-side partial aggregate of the version level, so
    even a transaction re-sent millions of times ships one row per map task;
    the transaction level then aggregates the (few) versions.
    """
    raw = fact.select("transaction_id", "loaded_at", "date_key", "net_revenue")
    versions = raw.groupBy("transaction_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("date_key").alias("date_key"),
        F.first("net_revenue").alias("net_revenue"))
    return versions.groupBy("transaction_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.max_by("date_key", "loaded_at").alias("date_key"),
        F.max_by("net_revenue", "loaded_at").alias("net_revenue"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("_rows") - 1).alias("copies"))


def late_sales_report(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """Per sale month: current lines, late lines and their revenue, restated transactions, copies."""
    hist = load_history(star_scan(spark, root).fact_sales)
    hist = hist.withColumn("year", key_year()).withColumn("month", key_month())
    due = F.date_add(key_date(), late_days).cast("timestamp_ntz")
    late = F.col("loaded_at") > due
    return hist.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.coalesce(M.money(F.sum(F.when(late, F.col("net_revenue")))), M.zero_money()).alias("late_net_revenue"),
        F.count_if(F.col("versions") >= 2).alias("restated"),
        F.sum("copies").cast("bigint").alias("copies"))


def unplanned_actuals(spark: SparkSession, root: str, years: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """Territory-months with current sales but no plan line: actuals the monthly reports drop.

    Both sides are reduced to cells first. A left join keeps it so: an anti join
    would be moved below the aggregation and match every sales line.
    """
    star = star_scan(spark, root)
    cur = current_sales_in(star.fact_sales, list(years), ["region_id", "net_revenue"])
    cells = cur.groupBy(*REVENUE_CELL).agg(M.money(F.sum("net_revenue")).alias("actual"),
                                          F.count(F.lit(1)).alias("lines"))
    planned = revenue_plan_cells(star.budget_revenue, list(years)).select(*REVENUE_CELL, "plan_lines")
    return cells.join(planned, list(REVENUE_CELL), "left").filter(F.col("plan_lines").isNull()).select(
        "region_id", "year", "month", "actual", "lines")


def cell_noise_diagnostics(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Per revenue cell: lines, buying customers, the largest customer's share, variance percent.

    One pass over current lines feeds everything: per-(cell, customer) sums
    (the hot key account collapses map-side), rolled up to the cell's lines,
    customers, largest customer and actual.
    """
    star = star_scan(spark, root)
    cur = current_sales_in(star.fact_sales, [year], ["region_id", "customer_id", "net_revenue"])
    per_customer = cur.groupBy("region_id", "year", "month", "customer_id").agg(
        F.sum("net_revenue").alias("rev"), F.count(F.lit(1)).alias("n"))
    per_cell = per_customer.groupBy(*REVENUE_CELL).agg(
        M.money(F.sum("rev")).alias("actual"), F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("customers"), F.max("rev").alias("top"))
    plan = revenue_plan_cells(star.budget_revenue, [year]).drop("plan_lines")
    grid = (plan.join(per_cell, list(REVENUE_CELL), "left")
            .join(star.dim_region.select("region_id", "region_name"), "region_id")
            .withColumn("actual", F.coalesce("actual", M.zero_money())))
    top_share = F.when((F.col("actual") > 0) & (F.col("lines") > 0), M.share("top", "actual"))
    return grid.select(
        "region_name", "month",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        top_share.alias("top_customer_share"),
        M.pct(F.col("actual") - F.col("budget"), "budget").alias("variance_pct"))


def revenue_bridge(current: DataFrame, regions: DataFrame, base_year: int, year: int) -> DataFrame:
    """Split each territory's revenue change from ``base_year`` to ``year`` into effects.

    Per territory and product, quantity and net revenue are summed for both
    years in one pass. Products with non-zero quantity in both years are
    "common"; for them unit price p = revenue / quantity and
      price  = sum q1 (p1 - p0)
      volume = (Q1 - Q0) x R0 / Q0          (common totals; 0 when Q0 = 0)
      mix    = sum p0 (q1 - q0) - volume
    and new_lost is the revenue change of all other products. The four
    effects add up to revenue_current - revenue_prior.
    """
    both = current.filter(F.col("year").isin(base_year, year))
    is0, is1 = F.col("year") == base_year, F.col("year") == year
    zero = M.zero_money()
    per_product = both.groupBy("region_id", "product_id").agg(
        F.coalesce(F.sum(F.when(is0, F.col("quantity"))), F.lit(0)).alias("q0"),
        F.coalesce(F.sum(F.when(is1, F.col("quantity"))), F.lit(0)).alias("q1"),
        F.coalesce(M.money(F.sum(F.when(is0, F.col("net_revenue")))), zero).alias("r0"),
        F.coalesce(M.money(F.sum(F.when(is1, F.col("net_revenue")))), zero).alias("r1"))
    q0, q1 = F.col("q0").cast("double"), F.col("q1").cast("double")
    r0, r1 = F.col("r0").cast("double"), F.col("r1").cast("double")
    common = (F.col("q0") != 0) & (F.col("q1") != 0)
    p0, p1 = r0 / q0, r1 / q1
    terms = per_product.select(
        "region_id", "r0", "r1",
        F.when(common, q1 * (p1 - p0)).alias("price_term"),
        F.when(common, p0 * (q1 - q0)).alias("quantity_term"),
        F.when(common, F.col("q0")).alias("cq0"), F.when(common, F.col("q1")).alias("cq1"),
        F.when(common, r0).alias("cr0"),
        F.when(~common, r1 - r0).alias("other_term"))
    per_region = terms.groupBy("region_id").agg(
        M.money(F.sum("r0")).alias("revenue_prior"), M.money(F.sum("r1")).alias("revenue_current"),
        F.coalesce(F.sum("price_term"), F.lit(0.0)).alias("price_effect"),
        F.coalesce(F.sum("quantity_term"), F.lit(0.0)).alias("_quantity"),
        F.coalesce(F.sum("cq0"), F.lit(0)).alias("_cq0"), F.coalesce(F.sum("cq1"), F.lit(0)).alias("_cq1"),
        F.coalesce(F.sum("cr0"), F.lit(0.0)).alias("_cr0"),
        F.coalesce(F.sum("other_term"), F.lit(0.0)).alias("new_lost_effect"))
    volume = F.when(F.col("_cq0") != 0, (F.col("_cq1") - F.col("_cq0")).cast("double") * F.col("_cr0")
                    / F.col("_cq0").cast("double")).otherwise(F.lit(0.0))
    out = per_region.withColumn("volume_effect", volume).withColumn(
        "mix_effect", F.col("_quantity") - F.col("volume_effect"))
    return out.join(regions.select("region_id", "region_name"), "region_id").select(
        "region_name", "revenue_prior", "revenue_current",
        M.money(F.col("revenue_current") - F.col("revenue_prior")).alias("change"),
        "price_effect", "volume_effect", "mix_effect", "new_lost_effect")


def price_volume_mix(spark: SparkSession, root: str, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """Revenue change over the prior year per territory, split into price, volume, mix and new/lost products."""
    star = star_scan(spark, root)
    cur = current_sales_in(star.fact_sales, [base_year, year], ["region_id", "product_id", "quantity", "net_revenue"])
    return revenue_bridge(cur, star.dim_region, base_year, year)


def fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far a direct plan-line to sales-line join would inflate each cell's budget.

    Both sides are counted per cell and the counts joined; the exploding join
    itself is never run.
    """
    star = star_scan(spark, root)
    plan = revenue_plan_cells(star.budget_revenue, None)
    cur = current_sales(star.fact_sales, ["region_id"])
    facts = cur.groupBy(*REVENUE_CELL).agg(F.count(F.lit(1)).alias("fact_rows"))
    j = plan.join(facts, list(REVENUE_CELL), "left").withColumn(
        "fact_rows", F.coalesce("fact_rows", F.lit(0)).cast("bigint"))
    naive = (F.col("budget").cast("decimal(38,2)") * F.col("fact_rows")).cast("decimal(38,2)")
    return j.select("region_id", "year", "month", F.col("plan_lines").alias("plan_rows"), "fact_rows",
                    "budget", naive.alias("naive_budget"),
                    F.when(F.col("fact_rows") > 0, F.col("fact_rows").cast("double")).alias("inflation"))


_B = S.base("2024, 2025")

SALES_MIX_SQL = _B + f""",
c AS (SELECT cur.year, cur.net_revenue, coalesce(r.region_name, 'unknown') AS rn,
             coalesce(ch.channel_name, 'unknown') AS cn, coalesce(p.category, 'unknown') AS pc
      FROM cur LEFT JOIN dim_region r USING (region_id) LEFT JOIN dim_channel ch USING (channel_id)
      LEFT JOIN dim_product p USING (product_id)),
u AS (SELECT 'region' AS dimension, year, rn AS member, net_revenue FROM c
      UNION ALL SELECT 'channel', year, cn, net_revenue FROM c
      UNION ALL SELECT 'category', year, pc, net_revenue FROM c),
a AS (SELECT dimension, year, member, CAST(sum(net_revenue) AS {S.M}) AS revenue FROM u GROUP BY ALL)
SELECT dimension, year, member, revenue,
       {S.dratio('revenue', 'sum(revenue) OVER (PARTITION BY dimension, year)')} AS share FROM a"""

SEGMENT_MIX_SQL = _B + f""",
cust AS (SELECT customer_id, segment FROM dim_customer
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
c AS (SELECT cur.year, cur.customer_id, cur.net_revenue,
             CASE lower(trim(cust.segment)) WHEN 'enterprise' THEN 'Enterprise' WHEN 'smb' THEN 'SMB'
                  WHEN 'consumer' THEN 'Consumer' ELSE 'Unknown' END AS segment
      FROM cur LEFT JOIN cust USING (customer_id)),
a AS (SELECT year, segment, CAST(sum(net_revenue) AS {S.M}) AS revenue,
             CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM c GROUP BY ALL)
SELECT year, segment, revenue, customers,
       {S.dratio('revenue', 'sum(revenue) OVER (PARTITION BY year)')} AS share FROM a"""

DISCOUNT_BY_CHANNEL_SQL = _B + f""",
a AS (SELECT year, month, coalesce(ch.channel_name, 'unknown') AS channel_name,
             CAST(sum(gross_revenue) AS {S.M}) AS gross, CAST(sum(coalesce(discount_amt, 0)) AS {S.M}) AS discount
      FROM cur LEFT JOIN dim_channel ch USING (channel_id) GROUP BY ALL)
SELECT year, month, channel_name, gross, discount, {S.dratio('discount', 'gross')} AS discount_rate FROM a"""

CUSTOMER_CONCENTRATION_SQL = _B + f""",
pc AS (SELECT year, customer_id, CAST(sum(net_revenue) AS {S.M}) AS revenue FROM cur
       WHERE year IN (2024, 2025) GROUP BY ALL),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY year) AS total,
             row_number() OVER (PARTITION BY year ORDER BY revenue DESC, customer_id) AS rk FROM pc),
s AS (SELECT year, CAST(rk AS INTEGER) AS rank, customer_id, revenue, {S.dratio('revenue', 'total')} AS share
      FROM t WHERE rk <= 10)
SELECT *, sum(share) OVER (PARTITION BY year ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cumulative_share FROM s"""

CATEGORY_MARGIN_SQL = _B + f""",
a AS (SELECT year, month, coalesce(p.category, 'unknown') AS category,
             CAST(sum(net_revenue) AS {S.M}) AS revenue, CAST(sum(total_cost) AS {S.M}) AS cost,
             CAST(sum(gross_profit) AS {S.M}) AS gross_profit
      FROM cur LEFT JOIN dim_product p USING (product_id) GROUP BY ALL)
SELECT *, {S.pct('gross_profit', 'revenue')} AS gross_margin_pct FROM a"""

LATE_SALES_REPORT_SQL = _B + f""",
h AS (SELECT transaction_id, count(*) AS nrows, count(DISTINCT loaded_at) AS nver
      FROM fact_sales GROUP BY transaction_id),
c AS (SELECT cur.*, h.nrows, h.nver,
             loaded_at > CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS TIMESTAMP) + INTERVAL 7 DAY AS late
      FROM cur JOIN h USING (transaction_id))
SELECT year, month, count(*) AS lines, count_if(late) AS late_lines,
       CAST(coalesce(sum(CASE WHEN late THEN net_revenue END), 0) AS {S.M}) AS late_net_revenue,
       count_if(nver >= 2) AS restated, CAST(sum(nrows - nver) AS BIGINT) AS copies
FROM c GROUP BY year, month"""

UNPLANNED_ACTUALS_SQL = _B + """
SELECT region_id, year, month, actual, lines FROM rev_act a
WHERE NOT EXISTS (SELECT 1 FROM budget_revenue b
                  WHERE b.region_id = a.region_id AND b.year = a.year AND b.month = a.month)"""

_B25 = S.base("2025")

CELL_NOISE_DIAGNOSTICS_SQL = _B25 + f""",
pc AS (SELECT region_id, year, month, customer_id, sum(net_revenue) AS rev, count(*) AS n
       FROM cur WHERE year = 2025 GROUP BY ALL),
cc AS (SELECT region_id, year, month, sum(n) AS lines, count(*) AS customers, max(rev) AS top
       FROM pc GROUP BY ALL)
SELECT g.region_name, g.month, CAST(coalesce(cc.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(cc.customers, 0) AS BIGINT) AS customers,
       CASE WHEN g.actual > 0 AND coalesce(cc.lines, 0) > 0 THEN CAST(cc.top AS DOUBLE) / CAST(g.actual AS DOUBLE)
       END AS top_customer_share,
       {S.pct('g.actual - g.budget', 'g.budget')} AS variance_pct
FROM rev_grid g LEFT JOIN cc USING (region_id, year, month)"""

FANOUT_AUDIT_SQL = S.base("SELECT DISTINCT year FROM budget_revenue") + """,
f AS (SELECT region_id, year, month, count(*) AS fact_rows FROM cur GROUP BY ALL)
SELECT p.region_id, p.year, p.month, p.plan_lines AS plan_rows, CAST(coalesce(f.fact_rows, 0) AS BIGINT) AS fact_rows,
       p.budget, CAST(p.budget * coalesce(f.fact_rows, 0) AS DECIMAL(38,2)) AS naive_budget,
       CASE WHEN coalesce(f.fact_rows, 0) > 0 THEN CAST(f.fact_rows AS DOUBLE) END AS inflation
FROM rev_plan p LEFT JOIN f USING (region_id, year, month)"""

PRICE_VOLUME_MIX_SQL = _B + f""",
pp AS (SELECT region_id, product_id,
              coalesce(sum(CASE WHEN year = 2024 THEN quantity END), 0) AS q0,
              coalesce(sum(CASE WHEN year = 2025 THEN quantity END), 0) AS q1,
              CAST(coalesce(sum(CASE WHEN year = 2024 THEN net_revenue END), 0) AS {S.M}) AS r0,
              CAST(coalesce(sum(CASE WHEN year = 2025 THEN net_revenue END), 0) AS {S.M}) AS r1
       FROM cur WHERE year IN (2024, 2025) GROUP BY ALL),
t AS (SELECT region_id, r0, r1, q0 <> 0 AND q1 <> 0 AS common,
             CAST(q0 AS DOUBLE) AS dq0, CAST(q1 AS DOUBLE) AS dq1, CAST(r0 AS DOUBLE) AS dr0,
             CAST(r1 AS DOUBLE) AS dr1, q0, q1 FROM pp),
g AS (SELECT region_id, CAST(sum(r0) AS {S.M}) AS revenue_prior, CAST(sum(r1) AS {S.M}) AS revenue_current,
             coalesce(sum(CASE WHEN common THEN dq1 * (dr1 / dq1 - dr0 / dq0) END), 0.0) AS price_effect,
             coalesce(sum(CASE WHEN common THEN dr0 / dq0 * (dq1 - dq0) END), 0.0) AS qty,
             coalesce(sum(CASE WHEN common THEN q0 END), 0) AS cq0, coalesce(sum(CASE WHEN common THEN q1 END), 0) AS cq1,
             coalesce(sum(CASE WHEN common THEN dr0 END), 0.0) AS cr0,
             coalesce(sum(CASE WHEN NOT common THEN dr1 - dr0 END), 0.0) AS new_lost_effect
      FROM t GROUP BY region_id),
v AS (SELECT *, CASE WHEN cq0 <> 0 THEN CAST(cq1 - cq0 AS DOUBLE) * cr0 / CAST(cq0 AS DOUBLE) ELSE 0.0 END
                AS volume_effect FROM g)
SELECT region_name, revenue_prior, revenue_current, CAST(revenue_current - revenue_prior AS {S.M}) AS change,
       price_effect, volume_effect, qty - volume_effect AS mix_effect, new_lost_effect
FROM v JOIN dim_region USING (region_id)"""
