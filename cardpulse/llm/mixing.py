"""Mix sources to target weights: whole copies first, then a Pareto order sample for the rest.

Every source gets a target in words. A document first receives the whole copies
that its source's target grants to all (target / source size, rounded down). The
remaining share of the source is the inclusion probability p of one more copy:
documents are ranked by random odds u/(1-u) divided by inclusion odds p/(1-p), and the
lowest ranks are taken until the source's remaining words are used up. The random
number u is a hash of the document, so reruns draw the same sample.

The few documents that hold a large part of their source are drawn first. The others
then get the inclusion probability that makes up for what these took, so the words
come near the target whatever the draw.

The sources share `epochs` times all words by weight. A source stops at
`max_copies` times its own words, and what it leaves is shared by the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.session import checkpoint_root, read_table

EPOCHS = 1.5
MAX_COPIES = 2
# Weights of the sources in code-point order, repeating; the null source comes last.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
# The random numbers are first summed in this many slices a source, so that only one
# slice of it is ever sorted.
SLICES = 4096
# A document with more than this part of its source's words is drawn before the
# others; a source has at most 50 of them.
LARGE = 0.02


def word_count(text: Column) -> Column:
    """Words are what stands between spaces and the controls tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(sizes: DataFrame, epochs: float, max_copies: int, weights: tuple[float, ...]) -> DataFrame:
    """Target words of each source; takes one row per source."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills_first = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.lit(float(max_copies)) * F.col("source_size"))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.lit(epochs) * F.sum("source_size").over(everything))
        .withColumn("cap_before", F.sum("cap").over(fills_first.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("weight_left", F.sum("weight").over(fills_first.rowsBetween(0, Window.unboundedFollowing)))
    )
    # Sources fill up in order of cap / weight: one is full if its share, after all
    # that are full before it, reaches its cap.
    full = F.col("cap_before") + F.col("fill") * F.col("weight_left") <= F.col("budget")
    left = F.first(F.when(~F.col("full"), (F.col("budget") - F.col("cap_before")) / F.col("weight_left")), ignorenulls=True)
    return (
        ranked.withColumn("full", full)
        .withColumn("per_weight", left.over(fills_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("per_weight") * F.col("weight")).alias("target"))
    )


def _draw(docs: DataFrame) -> Column:
    """A number in (0, 1) that follows from the document alone."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", "text", "source"), 12).cast("double") + 0.5) / float(2**52)


def mix_sources(
    docs: DataFrame,
    epochs: float = EPOCHS,
    max_copies: int = MAX_COPIES,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
) -> DataFrame:
    """The documents with `size`, `source_size`, `target` (its source's) and `copies`, the times the mix takes each.

    Needs doc_id, text and source; other columns stay as they are, except that
    columns with the four names above are replaced, and names that begin with an
    underscore are reserved. Null or blank texts have size 0
    and are taken like others. Null sources form one source. Rows that agree in
    doc_id, text and source are drawn together. An empty table gives an empty one.

    The sample of a source ends at the last document that fits. One further document,
    the one whose size comes nearest to the words still missing, closes the gap.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("size", "source_size", "target", "copies")
    slim = docs.select("source", word_count(F.col("text")).alias("size"), _draw(docs).alias("u")).checkpoint()
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = (
        _targets(sizes, epochs, max_copies, weights)
        .withColumn("share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("share") + 1e-12))
        .withColumn("p", F.greatest(F.col("share") - F.col("whole"), F.lit(0.0)))
        .withColumn("rest", F.col("p") * F.col("source_size"))
        .select("source", "source_size", "target", "whole", "p", "rest")
        .checkpoint()
    )

    def with_plan(rows: DataFrame, per_source: DataFrame) -> DataFrame:
        per_source = per_source.withColumnRenamed("source", "plan_source")
        return rows.join(per_source, F.col("source").eqNullSafe(F.col("plan_source")), "left").drop("plan_source")

    large = F.col("size") > LARGE * F.col("source_size")
    sized = with_plan(slim, plan.select("source", "source_size", "p", "rest"))
    in_order = Window.partitionBy("source").orderBy("u")
    all_large = Window.partitionBy("source")
    # A large document is taken if most of it lies within their share.
    drawn = (
        sized.where(large & (F.col("p") > 0))
        .withColumn("middle", F.sum("size").over(in_order) - F.col("size") / 2)
        .withColumn("large_words", F.sum("size").over(all_large))
        .withColumn("taken", F.col("middle") <= F.col("p") * F.col("large_words"))
        .groupBy("source")
        .agg(
            F.coalesce(F.max(F.when(F.col("taken"), F.col("u"))), F.lit(0.0)).alias("large_cut"),
            F.coalesce(F.sum(F.when(F.col("taken"), F.col("size"))), F.lit(0)).alias("large_taken"),
            F.first("large_words").alias("large_words"),
        )
    )
    nothing = {"large_cut": 0.0, "large_taken": 0, "large_words": 0}
    plan = with_plan(plan, drawn).fillna(nothing).withColumn("rest", F.greatest(F.col("rest") - F.col("large_taken"), F.lit(0.0)))
    others = F.col("source_size") - F.col("large_words")
    plan = plan.withColumn("p", F.when(F.col("p") > 0, F.least(F.when(others > 0, F.col("rest") / others).otherwise(0.0), F.lit(1.0))).otherwise(0.0)).checkpoint()
    small = sized.where(~large).select("source", "size", "u")

    # Pareto rank: random odds over inclusion odds. Among the other documents of a source
    # p is the same, so slices of u are slices of the ranking.
    rank = (F.col("u") / (1 - F.col("u"))) / (F.col("p") / (1 - F.col("p")))
    slices = small.groupBy("source", F.floor(F.col("u") * SLICES).alias("slice")).agg(F.sum("size").alias("words"))
    through = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    last = (
        with_plan(slices.withColumn("through", through), plan.select("source", "rest"))
        .where(F.col("through") > F.col("rest"))
        .groupBy("source")
        .agg(F.min("slice").alias("last_slice"), F.min_by(F.col("through") - F.col("words"), "slice").alias("before"))
    )
    in_last = (
        with_plan(small, with_plan(plan.where("p > 0 AND p < 1").select("source", "p", "rest"), last))
        .where(F.floor(F.col("u") * SLICES) == F.col("last_slice"))
        .withColumn("rank", rank)
        .withColumn("through", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    )
    fits = F.col("through") <= F.col("rest")
    cuts = in_last.groupBy("source").agg(
        F.coalesce(F.max(F.when(fits, F.col("u"))), F.first("last_slice") / SLICES).alias("cut"),
        F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("through"))), F.first("before")).alias("unused"),
    )
    cuts = cuts.toDF("source", "cut", "gap")
    # Without a cut all other documents fit, or none is wanted.
    plan = with_plan(plan, cuts).withColumns({
        "cut": F.when(F.col("p") > 0, F.coalesce("cut", F.lit(1.0))).otherwise(0.0),
        "gap": F.coalesce("gap", F.when(F.col("p") > 0, F.col("rest") - others).otherwise(F.col("rest"))),
    }).checkpoint()
    drawn_up_to = F.when(large, F.col("large_cut")).otherwise(F.col("cut"))
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (
        with_plan(slim, plan.select("source", "source_size", "large_cut", "cut", "gap"))
        .where((F.col("u") > drawn_up_to) & (miss < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(miss.alias("miss"), F.col("u").alias("u"))).getField("u").alias("closing_u"))
    )
    plan = with_plan(plan, closing).select("source", "source_size", "target", "whole", "large_cut", "cut", "closing_u").checkpoint()
    plan = plan.toDF("_source", "source_size", "target", "_whole", "_large_cut", "_cut", "_closing")
    sized = docs.withColumns({"size": word_count(F.col("text")), "_u": _draw(docs)})
    extra = (F.col("_u") <= F.when(large, F.col("_large_cut")).otherwise(F.col("_cut"))) | F.coalesce(F.col("_u") == F.col("_closing"), F.lit(False))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", (F.col("_whole") + extra.cast("int")).cast("int"))
        .drop("_u", "_source", "_whole", "_large_cut", "_cut", "_closing")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes from every document."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
