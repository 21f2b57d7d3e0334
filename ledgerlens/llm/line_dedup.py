"""Remove lines that repeat an earlier line, also if one character differs.

Equal lines are found by their hash. For lines within one edit, each line is
split into two segments, one more than the edits allowed, so that one segment of
the pair is equal. The other segment holds the edit and is split again, and so on:
what is left is a small gap in an otherwise equal line. Lines meet on what
surrounds the gap. A line looks for partners of its own length and of one character
less, where each segment begins and ends as that length has it. The texts in the
gap are then compared by a banded bit-parallel edit distance.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import small, stored, with_ids

#: Shorter lines are too short for an edit to tell little, and only go if they are equal.
LEAST = 10
#: Gaps that a line is tried with: two to the number of times that segments are split.
GAPS = 8
#: Copies from which on only the first copy of a line looks for partners.
OFTEN = 100


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two texts are within one insertion, deletion or exchange, in one pass over `b`.

    The state is two bit sets over the three diagonals of the band: those reached
    without an edit, and those reached with one.
    """
    size = F.length(b)
    chars = F.when(F.length(a) > 0, F.split(a, "")).otherwise(F.array().cast("array<string>"))
    # each character of b beside those of a on the three diagonals
    beside = F.arrays_zip(F.split(b, "").alias("b"), F.concat(F.array(F.lit(None).cast("string")), chars).alias("low"), chars.alias("same"), F.slice(chars, 2, F.greatest(F.length(a), F.lit(1))).alias("high"))

    def step(state: Column, at: Column) -> Column:
        match = sum((F.when(at[side] == at["b"], F.lit(1 << i)).otherwise(0) for i, side in enumerate(("low", "same", "high"))), F.lit(0))
        none = state["none"].bitwiseAND(match)
        # an exchange keeps the diagonal, a character only in b lowers it, one only in a raises it
        one = state["one"].bitwiseAND(match).bitwiseOR(state["none"]).bitwiseOR(F.shiftright(state["none"], 1)).bitwiseOR(F.shiftleft(none, 1)).bitwiseAND(F.lit(7))
        return F.struct(none.alias("none"), one.alias("one"))

    start = F.struct(F.lit(2).alias("none"), F.lit(6).alias("one"))
    reached = F.aggregate(F.slice(beside, 1, size), start, step, lambda s: s["none"].bitwiseOR(s["one"]))
    last = F.length(a) - size
    return F.when(F.abs(last) > 1, False).otherwise(F.get(F.array(*(reached.bitwiseAND(F.lit(1 << i)) > 0 for i in range(3))), last + 1))


def lines_of(documents: DataFrame) -> DataFrame:
    """Every line that can repeat: `doc_id`, its place `nth` and its `line` without outer spaces."""
    lines = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("nth", "line"))
    return lines.select("doc_id", "nth", F.btrim("line").alias("line")).where(F.length("line") > 0).withColumn("hash", F.xxhash64("line"))


def _edges(gap: Column, length: Column) -> tuple[Column, Column]:
    """Characters before a gap in a line of a length, and after it."""
    before = F.floor(length * gap / GAPS).cast("int")
    return before, (length - F.floor(length * (gap + 1) / GAPS)).cast("int")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """`doc_id` and `nth` of the lines that go: an earlier line is equal or within one edit.

    Lines are in order of `doc_id` and place. They are judged on the input, not on
    what is left of it.
    """
    lines = lines_of(documents)
    place = F.struct("doc_id", "nth")
    firsts = stored(lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("copies")), "lines")
    often = small(stored(firsts.where(F.col("copies") >= OFTEN).select("hash", "first"), "frequent-lines"))
    asking = lines.where(F.length("line") >= LEAST).join(often, "hash", "left").where(F.col("first").isNull() | (place == F.col("first")))
    gap, length = F.col("gap"), F.length("line")

    def surrounding(size: Column) -> Column:
        before, after = _edges(gap, size)
        return F.xxhash64(gap, size, F.left("line", before), F.right("line", after))

    gaps = F.explode(F.array(*(F.lit(g) for g in range(GAPS)))).alias("gap")
    tried = asking.select("hash", "line", gaps)
    own = tried.select(surrounding(length).alias("meet"), "hash", F.lit(False).alias("longer"), "gap")
    longer = tried.select(surrounding(length - 1).alias("meet"), "hash", F.lit(True).alias("longer"), "gap")
    meets = own.union(longer).repartition("meet").distinct()
    # of the lines of one length around a gap, the others of that length and the longer ones are partners
    around = Window.partitionBy("meet")
    counted = meets.withColumns({"low": F.min("hash").over(around), "high": F.max("hash").over(around), "none_shorter": F.min("longer").over(around)})
    met = stored(counted.where("low < high AND NOT none_shorter").drop("low", "high", "none_shorter"), "line-meetings")
    a, b = met.where("NOT longer").select("meet", F.col("hash").alias("a"), "gap"), met.select("meet", F.col("hash").alias("b"), "longer")
    pairs = stored(a.join(b, "meet").where("a < b OR (longer AND a <> b)").select("a", "b", "gap", "longer").distinct(), "line-pairs")
    ids = pairs.select(F.col("a").alias("hash")).union(pairs.select("b")).distinct()
    texts = stored(with_ids(lines.select("hash", "line"), ids, "hash").dropDuplicates(["hash"]), "line-texts")
    both = pairs.join(texts.select(F.col("hash").alias("a"), F.col("line").alias("one")), "a").join(texts.select(F.col("hash").alias("b"), F.col("line").alias("two")), "b")
    before, after = _edges(gap, F.length("one"))
    inner = [F.substr(c, before + 1, F.length(c) - before - after) for c in (F.col("one"), F.col("two"))]
    near = both.where(within_one_edit(*inner)).select("a", "b").distinct()
    near = near.union(near.select("b", "a")).toDF("hash", "other")
    earliest = near.join(firsts.select(F.col("hash").alias("other"), F.col("first").alias("before")), "other").groupBy("hash").agg(F.min("before").alias("before"))
    known = firsts.join(earliest, "hash", "left").where("copies > 1 OR before IS NOT NULL").select("hash", F.least("first", "before").alias("first"))
    return lines.select("doc_id", "nth", "hash").join(known, "hash").where(place > F.col("first")).select("doc_id", "nth")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """`doc_id`, `n_lines`, `n_removed` and the `text` that is left of each document.

    Null texts have no lines. Empty lines always stay, and lines of under LEAST characters
    only go if an earlier line is equal. Rows
    without `doc_id` are returned whole; rows that repeat one share what goes.
    """
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("nth").alias("gone"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(gone, "doc_id", "left").withColumn("lines", F.split("text", "\n"))
    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.filter("lines", lambda _, i: ~F.array_contains("gone", i)), "\n"))
    return rows.select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"), left.alias("text"))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that an earlier one has."""
    return remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
