"""Toxicity scores from two Kneser-Ney language models, one per class of labelled texts.

The models predict each byte of a lower-cased text from the bytes before it. Their
counts come from all labelled documents outside the held-out fold; counts below the
highest order are shared by both classes, so expressions that are rare in one class
back off to the same probabilities. A text's score follows from the difference of its
log-likelihoods, divided by its length. Two numbers that turn this difference into a
probability are fitted on the labelled documents that the counts leave out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.joins import small_side
from cardpulse.session import checkpoint_root, read_table

ORDER = 4
# Bytes of a passage; a text is as toxic as its most toxic passage.
PASSAGE = 24
DISCOUNT = 0.75
CLASSES = ("clean", "toxic")
# The most frequent n-grams, which every task holds; rarer ones are joined to the texts that have them.
TABLE_GRAMS = 1_000_000
FOLDS = 5
HELD_OUT_FOLD = 0
FIT_FOLD = 1

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += np.uint32(32)
_FOLDED[[9, 10, 11, 12, 13]] = 32


def fold(doc_id: Column, folds: int = FOLDS) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def grams(text: str | None) -> np.ndarray:
    """Every byte of the text packed with the order - 1 bytes before it; spaces stand before the start."""
    data = (" " * (ORDER - 1) + (text or "") + " ").encode("utf-8", "surrogatepass")
    codes = _FOLDED[np.frombuffer(data, "uint8")]
    count = len(codes) - ORDER + 1
    packed = codes[:count].copy()
    for k in range(1, ORDER):
        packed = (packed << np.uint32(8)) | codes[k : k + count]
    return packed


def count_grams(labelled: DataFrame) -> DataFrame:
    """gram, clean, toxic: how often each n-gram occurs in the texts of each class."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for toxic in (0, 1):
                waiting, size = [], 0
                texts = rows["text"][rows["toxic"] == toxic]
                for i, text in enumerate(texts):
                    waiting.append(grams(text))
                    size += len(waiting[-1])
                    if size > 1 << 23 or i == len(texts) - 1:
                        found, n = np.unique(np.concatenate(waiting), return_counts=True)
                        counts = {"clean": n * (1 - toxic), "toxic": n * toxic}
                        yield pd.DataFrame({"gram": found.astype("int64")} | counts)
                        waiting, size = [], 0

    counted = labelled.select("text", "toxic").mapInPandas(count, "gram long, clean long, toxic long")
    return counted.groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def shared_probabilities(counts: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """tail, shared: the probability of the last byte of each n-gram of order - 1 bytes, in both classes.

    Built from the number of different bytes that stand before each shorter n-gram.
    """
    kinds = {ORDER: counts.select(F.col("gram").alias("tail"))}
    for length in range(ORDER - 1, 0, -1):
        tail = F.col("tail").bitwiseAND((1 << 8 * length) - 1).alias("tail")
        kinds[length] = kinds[length + 1].groupBy(tail).agg(F.count("*").alias("before"))
    context = Window.partitionBy(F.shiftright("tail", 8))
    total, types = F.sum("before").over(context), F.count("*").over(context)
    lower = F.lit(1 / 256)
    rows = kinds[1]
    for length in range(1, ORDER):
        shared = rows.select("tail", ((F.col("before") - discount + discount * types * lower) / total).alias("shared"))
        if length < ORDER - 1:
            shorter = F.col("tail").bitwiseAND((1 << 8 * length) - 1).alias("shorter")
            rows = kinds[length + 1].select("*", shorter).join(shared.toDF("shorter", "lower"), "shorter")
            lower = F.col("lower")
    return shared


def log_ratios(counts: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """gram, n, ratio, backoff: log P(byte | toxic) - log P(byte | clean) of each counted n-gram.

    Both classes are interpolated with the shared probabilities. `backoff` is the value
    for all n-grams that begin with the same order - 1 bytes and were never counted:
    there, the shared probability cancels out.
    """
    shared = shared_probabilities(counts, discount)
    context = Window.partitionBy(F.shiftright("gram", 8))
    rows = counts.withColumn("tail", F.col("gram").bitwiseAND((1 << 8 * (ORDER - 1)) - 1)).join(shared, "tail")
    totals = [F.sum(name).over(context).alias(f"{name}_total") for name in CLASSES]
    taken = [F.sum(F.least(F.col(name), F.lit(discount))).over(context).alias(f"{name}_taken") for name in CLASSES]
    rows = rows.select("*", *totals, *taken)

    # A class's own counts less the discount, whose mass goes to the shared probabilities.
    def kept(name: str) -> Column:
        return F.when(F.col(f"{name}_total") > 0, F.greatest(F.col(name) - discount, F.lit(0.0)) / F.col(f"{name}_total")).otherwise(0.0)

    def passed_on(name: str) -> Column:
        return F.when(F.col(f"{name}_total") > 0, F.col(f"{name}_taken") / F.col(f"{name}_total")).otherwise(1.0)

    clean, toxic = (F.log(kept(name) + passed_on(name) * F.col("shared")) for name in CLASSES)
    backoff = F.log(passed_on("toxic")) - F.log(passed_on("clean"))
    return rows.select("gram", (F.col("clean") + F.col("toxic")).alias("n"), (toxic - clean).alias("ratio"), backoff.alias("backoff"))


@dataclass(frozen=True)
class TaskTable:
    """What every task holds: ratios of frequent n-grams, and the backoff of every counted context. Both are sorted."""

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray

    def find(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each n-gram stands in the table, and whether it does."""
        at = np.searchsorted(self.grams, packed)
        return at, self.grams[at] == packed

    def unseen(self, packed: np.ndarray) -> np.ndarray:
        """Ratios of n-grams that were never counted."""
        context = packed >> np.uint32(8)
        at = np.searchsorted(self.contexts, context)
        return np.where(self.contexts[at] == context, self.backoff[at], np.float32(0))


@dataclass(frozen=True)
class Model:
    """Log ratios of all n-grams: the frequent ones for every task, the others (if any) as a table to join."""

    table: TaskTable
    others: DataFrame | None
    slope: float = 1.0
    offset: float = 0.0


def split_by_frequency(ratios: DataFrame, most: int) -> Model:
    """At most `most` n-grams go to every task: all that occur at least so often that they fit."""
    # One row for each power of 1.1 of the counts.
    level = F.floor(F.log("n") / np.log(1.1))
    levels = ratios.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    fits = levels["level"][levels["count"].cumsum() <= most]
    least = int(fits.min() if len(fits) else levels["level"].max() + 1) if len(levels) else 0
    # Fetched as columns: one object for each row would take the driver hundreds of megabytes.
    frequent = ratios.where(level >= least).select("gram", "ratio").toArrow().to_pandas().sort_values("gram")
    contexts = ratios.groupBy(F.shiftright("gram", 8).alias("context")).agg(F.min("backoff").alias("backoff"))
    contexts = contexts.toArrow().to_pandas().sort_values("context")

    # No text holds the byte 255, so the last entry matches nothing.
    def keys(packed: pd.Series) -> np.ndarray:
        return np.append(packed.to_numpy("int64"), (1 << 8 * ORDER) - 1).astype("uint32")

    def values(found: pd.Series) -> np.ndarray:
        return np.append(found.to_numpy("float32"), np.float32(0))

    table = TaskTable(keys(frequent["gram"]), values(frequent["ratio"]), keys(contexts["context"]), values(contexts["backoff"]))
    return Model(table, ratios.where(level < least).select("gram", "ratio") if len(fits) < len(levels) else None)


def difference(text: str | None, table: TaskTable, others: np.ndarray | None = None, passage: int = PASSAGE) -> float:
    """Toxic minus clean log-likelihood per byte, in the passage of the text where it is largest.

    `others` holds gram and ratio of n-grams that the table leaves out.
    """
    packed = grams(text)
    at, known = table.find(packed)
    ratios = table.ratios[at]
    ratios[~known] = table.unseen(packed[~known])
    if others is not None and len(others):
        rare = {int(gram): ratio for gram, ratio in others}
        for i in np.flatnonzero(~known):
            ratios[i] = rare.get(int(packed[i]), ratios[i])
    sums = np.cumsum(ratios, dtype=float)
    if len(sums) <= passage:
        return float(sums[-1]) / passage
    return float(max(sums[passage - 1], (sums[passage:] - sums[:-passage]).max())) / passage


def fit_score(scored: DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve from `difference` to the probability of `toxic`."""
    n, toxic = scored.agg(F.count("*"), F.sum("toxic")).first()
    if not 0 < (toxic or 0) < n:
        return 1.0, 10.0 if toxic else -10.0
    rows = scored.select(array_to_vector(F.array("difference")).alias("features"), F.col("toxic").cast("double").alias("label"))
    # A small penalty keeps the slope finite where the classes separate.
    curve = LogisticRegression(regParam=0.01 / n, maxIter=50).fit(rows)
    return float(curve.coefficients[0]), float(curve.intercept)


def toxicity_model(docs: DataFrame, labels: DataFrame, table_grams: int = TABLE_GRAMS) -> Model:
    """Log ratios of all n-grams, and slope and offset of the score. Learns from no held-out document."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("fold", fold(F.col("doc_id"))).checkpoint()
    texts = docs.select("doc_id", "text")
    counted = texts.join(small_side(known.where(~F.col("fold").isin(HELD_OUT_FOLD, FIT_FOLD))), "doc_id")
    model = split_by_frequency(log_ratios(count_grams(counted).checkpoint()).checkpoint(), table_grams)
    fitted = texts.join(small_side(known.where(F.col("fold") == FIT_FOLD)), "doc_id")
    slope, offset = fit_score(score_texts(fitted, model).select("difference", "toxic").checkpoint())
    return replace(model, slope=slope, offset=offset)


def _other_grams(docs: DataFrame, model: Model, shared: Broadcast) -> DataFrame:
    """_text, _others: n-grams of each text that are counted but not in the table of every task.

    Texts are named by a hash. If two share one, both get the n-grams of both, which
    changes nothing, as each looks up its own.
    """

    def missing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for name, text in zip(rows["_text"], rows["text"]):
                packed = np.unique(grams(text))
                yield pd.DataFrame({"_text": name, "gram": packed[~shared.value.find(packed)[1]].astype("int64")})

    found = docs.select(F.xxhash64("text").alias("_text"), "text").mapInPandas(missing, "_text long, gram long").distinct()
    found = found.join(small_side(model.others), "gram")
    return found.groupBy("_text").agg(F.collect_list(F.array(F.col("gram").cast("double"), "ratio")).alias("_others"))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """The rows with `difference`, the log-likelihood difference of their most toxic passage."""
    shared = docs.sparkSession.sparkContext.broadcast(model.table)
    if model.others is None:

        @F.pandas_udf("double")
        def differences(texts: pd.Series) -> pd.Series:
            return pd.Series([difference(text, shared.value) for text in texts], dtype=float)

        return docs.withColumn("difference", differences("text"))

    @F.pandas_udf("double")
    def all_differences(texts: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([difference(text, shared.value, rare) for text, rare in zip(texts, others)], dtype=float)

    named = docs.withColumn("_text", F.xxhash64("text")).join(_other_grams(docs, model, shared), "_text", "left")
    return named.withColumn("difference", all_differences("text", "_others")).drop("_text", "_others")


def toxicity_scores(docs: DataFrame, labels: DataFrame, table_grams: int = TABLE_GRAMS) -> DataFrame:
    """`docs` with held_out, score (0 to 1, higher is more likely toxic) and predicted (1 from 0.5).

    Needs doc_id and text in docs, and doc_id and toxic (0 or 1) in labels; other label
    values are ignored, and a document with both counts as toxic. Columns of docs with
    the result names are replaced. Null and empty texts get the score of a text without
    evidence. Without labels of both classes all scores are near 0 (or 1, if only toxic
    ones are known). `table_grams` sets how much of the model each task holds; the rest is
    joined, so scores do not depend on it.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("held_out", "score", "predicted", "difference")
    model = toxicity_model(docs, labels, table_grams)
    score = 1 / (1 + F.exp(-(F.col("difference") * model.slope + model.offset)))
    scored = score_texts(docs, model).withColumn("score", score).drop("difference")
    held_out = F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False))
    return scored.withColumns({"held_out": held_out, "predicted": (F.col("score") >= 0.5).cast("int")})


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")
