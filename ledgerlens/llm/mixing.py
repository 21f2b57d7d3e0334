"""Mix sources to target weights under a token budget.

Sources form a tree of domains, languages and sources. The budget goes down the
tree by weight. A child that cannot fill its share, even by repeating its
documents up to `epochs` times, leaves the rest to its siblings; only what all of
them cannot take is left to the siblings of their parent. Each source then gives
its documents in seeded order, epoch after epoch, until its budget is reached.

The order is never made whole: documents fall into buckets by their hash, whole
buckets are counted, and only the one bucket in which a budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import small, stored

LEVELS = ("domain", "lang", "source")
#: Buckets of the seeded order of each source.
BUCKETS = 4096
#: Bytes of a token, for counting tokens without a tokenizer.
TOKEN_BYTES = 4

#: Sources crawled from the open web; all others are curated.
CRAWLED = ("src0",)
#: Shares among siblings; a node that is not named has weight 1.
WEIGHTS = {"domain": {"crawled": 0.5, "curated": 0.5}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, "source": {}}


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    named = weights.get(level) or {}
    if any(w <= 0 for w in named.values()):
        raise ValueError("weights must be over 0")
    pairs = [F.lit(x) for pair in named.items() for x in pair]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.coalesce(F.col(level), F.lit(""))), F.lit(1.0)) if pairs else F.lit(1.0)


def source_budgets(sizes: DataFrame, budget: Column, weights: dict[str, dict[str, float]]) -> DataFrame:
    """`sizes` has a row for each source with its `room`, the tokens that it can give; adds its `budget`."""
    tree = sizes.withColumn("budget", budget.cast("double"))
    for depth, level in enumerate(LEVELS):
        above, here = list(LEVELS[:depth]), list(LEVELS[: depth + 1])
        nodes = tree.groupBy(*here).agg(F.sum("room").cast("double").alias("room"), F.first("budget").alias("given")).withColumn("weight", _weight(level, weights))
        # the child that fills up first comes first; those before the first that does not are full
        order = Window.partitionBy(*above).orderBy(F.col("room") / F.col("weight"), *(F.col(c) for c in here))
        all_of = Window.partitionBy(*above)
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        nodes = nodes.withColumn("left", F.greatest(F.lit(0.0), F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))))
        nodes = nodes.withColumn("full", F.col("room") * F.sum("weight").over(after) <= F.col("left") * F.col("weight"))
        taken = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(all_of)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_of)
        share = F.when(F.col("full"), F.col("room")).otherwise(F.greatest(F.lit(0.0), F.col("given") - taken) * F.col("weight") / open_weight)
        nodes = nodes.select(*(F.col(c).alias(f"_{c}") for c in here), share.alias("share"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in here]
        tree = tree.join(nodes, same).withColumn("budget", F.col("share")).select(*sizes.columns, "budget")
    return tree


def mix_sources(documents: DataFrame, weights: dict[str, dict[str, float]], share: float = 1.0, epochs: int = 2, seed: int = 0) -> DataFrame:
    """Rows of `documents` as often as the mixture takes them; `epoch` counts from 0.

    `documents` needs `doc_id`, `text`, `domain`, `lang` and `source`. The budget is
    `share` of all tokens. Nulls in the last three are sources of their own. Texts
    without bytes count no token and come once. A budget is never exceeded; rows
    that repeat an id are taken or left together.
    """
    clash = [c for c in documents.columns if c.startswith("mix_") or c == "epoch"]
    rows = documents.drop(*clash).withColumn("mix_tokens", F.coalesce(F.ceil(F.octet_length("text") / TOKEN_BYTES), F.lit(0)))
    rows = rows.withColumn("mix_leaf", F.xxhash64(*(F.struct(F.col(c).isNull(), c) for c in LEVELS)))

    def place(epoch: Column) -> Column:
        return F.xxhash64("doc_id", F.lit(seed), epoch)

    def bucket(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 40), F.lit(BUCKETS))

    light = rows.select(*LEVELS, "mix_leaf", "doc_id", "mix_tokens")
    sizes = light.groupBy(*LEVELS, "mix_leaf").agg(F.sum("mix_tokens").alias("tokens")).withColumn("room", F.col("tokens") * epochs)
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    leaves = source_budgets(sizes, F.lit(float(total) * share), weights)
    whole = F.when(F.col("tokens") > 0, F.least(F.lit(epochs), F.floor((F.col("budget") + 1e-6) / F.col("tokens")))).otherwise(1).cast("int")
    leaves = leaves.select("mix_leaf", whole.alias("mix_whole"), (F.col("budget") - whole * F.col("tokens") + 1e-6).alias("rest"))
    leaves = small(stored(leaves, "source-budgets"))

    # in the epoch that a budget does not fill: whole buckets first, then rows of the bucket in which it ends
    last = light.join(leaves, "mix_leaf").withColumn("place", place(F.col("mix_whole"))).withColumn("bucket", bucket(F.col("place")))
    counted = last.groupBy("mix_leaf", "bucket").agg(F.sum("mix_tokens").alias("size"), F.first("rest").alias("rest"))
    upto = F.sum("size").over(Window.partitionBy("mix_leaf").orderBy("bucket"))
    counted = counted.withColumn("upto", upto).where("upto > rest").groupBy("mix_leaf").agg(F.min(F.struct("bucket", (F.col("upto") - F.col("size")).alias("before"))).alias("end"))
    edge = last.join(counted.select("mix_leaf", F.col("end.bucket").alias("bucket"), F.col("end.before").alias("before")), ["mix_leaf", "bucket"])
    within = F.sum("mix_tokens").over(Window.partitionBy("mix_leaf").orderBy("place", "doc_id"))  # equal rows count together
    taken = edge.withColumn("upto", F.col("before") + within).where("upto <= rest").groupBy("mix_leaf").agg(F.max(F.struct("place", "doc_id")).alias("mix_last"))
    plan = leaves.join(counted.select("mix_leaf", F.col("end.bucket").alias("mix_end")), "mix_leaf", "left").join(taken, "mix_leaf", "left")
    plan = small(stored(plan.select("mix_leaf", "mix_whole", "mix_end", "mix_last"), "source-prefixes"))

    rows = rows.join(plan, "mix_leaf").withColumn("mix_place", place(F.col("mix_whole"))).withColumn("mix_bucket", bucket(F.col("mix_place")))
    inside = F.col("mix_end").isNull() | (F.col("mix_bucket") < F.col("mix_end"))
    inside |= (F.col("mix_bucket") == F.col("mix_end")) & F.coalesce(F.struct(F.col("mix_place").alias("place"), "doc_id") <= F.col("mix_last"), F.lit(False))
    again = F.when((F.col("mix_tokens") > 0) & (F.col("mix_whole") < epochs) & inside, 1).otherwise(0)
    times = F.when(F.col("mix_tokens") == 0, 1).otherwise(F.col("mix_whole") + again)
    copies = rows.withColumn("mix_times", times).where("mix_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("mix_times") - 1)))
    return copies.select(*(c for c in documents.columns if c not in clash), "epoch")


def mixed(documents: DataFrame) -> DataFrame:
    """The standard mixture: half crawled, half curated, with all tokens that there are as the budget."""
    domain = F.when(F.col("source").isin(*CRAWLED), "crawled").otherwise("curated")
    return mix_sources(documents.withColumn("domain", domain), WEIGHTS)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document as often as the standard mixture takes it."""
    return mixed(spark.read.parquet(f"{root}/documents.parquet"))
