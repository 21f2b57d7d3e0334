"""Small hand-built tables for known-answer tests, written as a star folder.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlens.sources.star import SCHEMAS

D = Decimal


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def sale(tid, date_key, region, net, loaded, product=1, channel=1, customer=1, qty=1, discount=D("0.00"),
         gross=None, cost=D("0.00")):
    gross = net if gross is None else gross
    return (tid, date_key, product, region, channel, customer, qty, gross, cost, gross, discount, net,
            cost, net - cost, loaded)


REGIONS = [(1, "North", "A"), (2, "South", "A"), (3, "Ødú  Coast", "B")]
DEPARTMENTS = [(10, "Admin", "CC-10"), (11, "Sales", "CC-11")]
CHANNELS = [(1, "Online"), (2, "Retail")]
PRODUCTS = [(1, "Widget", "Tools", D("6.00"), D("10.00")), (2, "Gadget", "Toys", D("3.00"), D("5.00"))]
CUSTOMERS = [(1, "Acme", "SMB", 1, ts("2023-01-01")), (2, "Bolt", "enterprise ", 2, ts("2023-01-01"))]


def write_star(spark: SparkSession, root: str, **tables) -> str:
    """Write each given table (rows) under its schema; dimensions default to the small sets above."""
    defaults = {"dim_region": REGIONS, "dim_department": DEPARTMENTS, "dim_channel": CHANNELS,
                "dim_product": PRODUCTS, "dim_customer": CUSTOMERS, "fact_sales": [], "budget_revenue": [],
                "budget_opex": [], "actual_opex": []}
    defaults.update(tables)
    for name, rows in defaults.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
