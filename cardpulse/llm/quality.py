"""Quality rules for documents: fixed limits, and outliers among documents of their own kind.

A document is measured by counts over its whole text. Fixed rules reject texts that are
very short or mostly repeat themselves. The rest is judged against the documents of the
same language and source: the counts become a vector of transformed shares, and a
minimum-covariance-determinant estimate gives the centre and the covariance of the
densest three quarters of such vectors. Documents far from that centre in Mahalanobis
distance are rejected, whatever the share of odd documents in the group.

Everything is built from column expressions, joins and aggregates that combine before
their shuffle, so a source with a third of all documents costs no more than others.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.joins import small_side
from cardpulse.session import new_work_dir, read_table

SPACES = " \t\n\x0b\f\r"
WINDOW_WORDS = 8
SHORTEST = 20
MOST_REPEATED = 0.3

# Per statistic: how it follows from the counts, and the least spread that a group is
# taken to have. Most groups have no symbols or repeated lines at all, which would make
# any single one infinitely far.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.03),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.03),
    "marks": ("sqrt(n_marks / n_words)", 0.06),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.5),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.15),
}
# Share of a group's documents that its estimate rests on.
COVERAGE = 0.75
# Groups with fewer documents share an estimate with the other small groups of their
# language, and small languages with each other.
SMALLEST_GROUP = 100
# A normal document is rejected this rarely.
FALSE_ALARMS = 1e-6
MOST_STEPS = 12
RANKS_PER_GROUP = 10_000

_PAIRS = list(combinations_with_replacement(range(len(STATISTICS)), 2))


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in runs of `window` words that occur more than once in the array."""
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(1), F.size(words) - (window - 1))).otherwise(F.array().cast("array<int>"))

    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), (i + 1).alias("at"))))
        # Neighbours with one hash; the words themselves decide.
        return F.transform(F.array(order), lambda o: _covered(_repeats(o, words, window), window))[0]

    none = F.lit(0).cast("long")
    return F.transform(
        F.array(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(none),
    )[0]


def _repeats(order: Column, words: Column, window: int) -> Column:
    """Starts of all runs that equal a neighbour, in text order."""
    pairs = F.arrays_zip(order.alias("a"), F.slice(order, F.lit(2), F.size(order)).alias("b"))
    same = F.filter(
        pairs,
        lambda p: (p["a"]["hash"] == p["b"]["hash"])
        & (F.slice(words, p["a"]["at"], window) == F.slice(words, p["b"]["at"], window)),
    )
    return F.array_sort(F.array_distinct(F.flatten(F.transform(same, lambda p: F.array(p["a"]["at"], p["b"]["at"])))))


def _covered(starts: Column, window: int) -> Column:
    """Length of the union of the runs that begin at the sorted starts."""
    state = F.struct(F.lit(0).cast("long").alias("words"), F.lit(1).alias("next"))

    def step(s: Column, start: Column) -> Column:
        new = start + window - F.greatest(start, s["next"])
        return F.struct((s["words"] + new).alias("words"), (start + window).alias("next"))

    return F.aggregate(starts, state, step)["words"]


def _kept_only(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """`docs` without its text, plus counts over the whole text and the verdict of the fixed rules.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_marks
    (long) and base_failed; columns of these names are replaced. A null text counts as
    empty, and an empty text fails as too short. Words stand between spaces and the
    controls tab to carriage return. A repeated line is one with a word that equals an
    earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": _kept_only(text, r"#*$%&|<>"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_capitals": _kept_only(text, "A-Z"),
        "n_marks": _kept_only(text, ".,;:!?"),
    }
    kept = [c for c in docs.columns if c not in (*counts, "base_failed", "text")]
    # Exploding an array of one keeps the words from being split again for every use.
    split = docs.select(*kept, "text", F.explode(F.array(F.struct(words.alias("_words"), lines.alias("_lines")))).alias("_split"))
    measured = split.select(*kept, "text", "_split.*").select(*kept, *[c.alias(name) for name, c in counts.items()])
    failed = (F.col("n_words") < SHORTEST) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def _vector() -> list[Column]:
    """The statistics; documents without words stand at zero."""
    return [F.coalesce(F.when(F.col("n_words") > 0, F.expr(rule)), F.lit(0.0)).alias(f"x{i}") for i, (rule, _) in enumerate(STATISTICS.values())]


def _groups(measured: DataFrame) -> DataFrame:
    """The group of every lang and source: their own if it is large enough, else a shared one."""
    pairs = measured.groupBy("lang", "source").agg(F.count("*").alias("rows"))
    small = pairs.where(F.col("rows") < SMALLEST_GROUP)
    languages = small.groupBy(F.col("lang").alias("small_lang")).agg(F.sum("rows").alias("lang_rows"))
    joined = pairs.join(languages, F.col("lang").eqNullSafe(F.col("small_lang")), "left")
    own, shared = F.struct("lang", "source"), F.struct("lang")
    key = F.when(F.col("rows") >= SMALLEST_GROUP, F.to_json(own)).when(F.col("lang_rows") >= SMALLEST_GROUP, F.concat(F.lit("small "), F.to_json(shared)))
    return joined.select("lang", "source", F.coalesce(key, F.lit("small")).alias("group"))


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def _factor(estimates: DataFrame) -> DataFrame:
    """From the covariances c0_0, c0_1, ...: log determinant `volume`, and w0_0, w1_0, ..., the inverse of their Cholesky factor."""
    size = len(STATISTICS)
    for j in range(size):
        for i in range(j, size):
            rest = F.col(f"c{j}_{i}") - _sum([F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)])
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}_{j}")
            estimates = estimates.withColumn(f"l{i}_{j}", value)
    for j in range(size):
        estimates = estimates.withColumn(f"w{j}_{j}", 1 / F.col(f"l{j}_{j}"))
        for i in range(j + 1, size):
            dot = _sum([F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}") for k in range(j, i)])
            estimates = estimates.withColumn(f"w{i}_{j}", -dot / F.col(f"l{i}_{i}"))
    volume = _sum([2 * F.ln(f"l{i}_{i}") for i in range(size)])
    weights = [f"w{i}_{j}" for i in range(size) for j in range(i + 1)]
    return estimates.select("group", "start", *[f"m{i}" for i in range(size)], *weights, volume.alias("volume"))


def _distance() -> Column:
    """Squared Mahalanobis distance of x0, x1, ... from the centre m0, m1, ..."""
    rows = [_sum([F.col(f"w{i}_{k}") * (F.col(f"x{k}") - F.col(f"m{k}")) for k in range(i + 1)]) for i in range(len(STATISTICS))]
    return _sum([F.pow(row, F.lit(2.0)) for row in rows])


def chi_square_quantile(share: float, freedom: int) -> float:
    """Quantile of the chi-square distribution, after Wilson and Hilferty."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * math.sqrt(spread)) ** 3


def _moments(values: list[Column], scales: list[Column]) -> list[Column]:
    """Covariances c0_0, c0_1, ... of scaled values, with the least spread of each statistic added."""
    least = [spread for _, spread in STATISTICS.values()]
    columns = []
    for i, j in _PAIRS:
        value = F.covar_pop(values[i], values[j]) * scales[i] * scales[j]
        columns.append((value + F.lit(least[i] ** 2 if i == j else 0.0)).alias(f"c{i}_{j}"))
    return columns


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Two robust starts for each group: medians with the spread of the middle half, alone and with damped covariances."""
    size = len(STATISTICS)
    middle = rows.groupBy("group").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], RANKS_PER_GROUP).alias(f"q{i}") for i in range(size)])
    centres = middle.select(
        "group",
        *[F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in range(size)],
        *[
            F.greatest((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, F.lit(spread)).alias(f"s{i}")
            for i, (_, spread) in enumerate(STATISTICS.values())
        ],
    ).checkpoint()
    plain = [(F.pow(f"s{i}", F.lit(2.0)) if i == j else F.lit(0.0)).alias(f"c{i}_{j}") for i, j in _PAIRS]
    alone = centres.select("group", F.lit(0).alias("start"), *[f"m{i}" for i in range(size)], *plain)
    damped = [F.tanh((F.col(f"x{i}") - F.col(f"m{i}")) / F.col(f"s{i}")) for i in range(size)]
    spreads = [F.first(f"s{i}") for i in range(size)]
    together = rows.join(small_side(centres), "group").groupBy("group").agg(*[F.first(f"m{i}").alias(f"m{i}") for i in range(size)], *_moments(damped, spreads))
    return _factor(alone.unionByName(together.withColumn("start", F.lit(1)))).checkpoint()


def _concentrate(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the documents nearest to the old ones: the covered share of every group."""
    size = len(STATISTICS)
    placed = rows.join(small_side(estimates), "group").select("group", "start", *[f"x{i}" for i in range(size)], _distance().alias("distance"))
    reach = placed.groupBy("group", "start").agg(F.percentile_approx("distance", COVERAGE, RANKS_PER_GROUP).alias("reach")).checkpoint()
    near = placed.join(small_side(reach), ["group", "start"]).where("distance <= reach")
    values = [F.col(f"x{i}") for i in range(size)]
    moments = near.groupBy("group", "start").agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(values)], *_moments(values, [F.lit(1.0)] * size))
    return _factor(moments).checkpoint()


def fit_groups(rows: DataFrame) -> DataFrame:
    """Per group the estimate of least determinant, and the largest squared distance of a normal document.

    `rows` needs group and the statistics x0, x1, ... Estimates move to the documents
    nearest to them until their determinants stop falling.
    """
    estimates = _first_estimates(rows)
    total = math.inf
    for _ in range(MOST_STEPS):
        estimates = _concentrate(rows, estimates)
        now, count = estimates.agg(F.sum("volume"), F.count("*")).first()
        if not count or total - now < 1e-3 * count:
            break
        total = now
    columns = [c for c in estimates.columns if c not in ("group", "start")]
    best = estimates.groupBy("group").agg(F.min_by(F.struct(*columns), F.struct("volume", "start")).alias("best")).select("group", "best.*").checkpoint()
    freedom = len(STATISTICS)
    # The estimate rests on the densest part, which makes distances too large; the median corrects it.
    median = F.percentile_approx(_distance(), 0.5, RANKS_PER_GROUP) / chi_square_quantile(0.5, freedom)
    scale = rows.join(small_side(best), "group").groupBy("group").agg(F.greatest(median, F.lit(1.0)).alias("scale"))
    return best.join(scale, "group").withColumn("limit", F.col("scale") * chi_square_quantile(1 - FALSE_ALARMS, freedom))


def reject_outliers(measured: DataFrame) -> DataFrame:
    """`measured`, from with_measures, plus distance (double) and kept (boolean), which replace columns of these names.

    Needs lang and source too; nulls form groups of their own. `distance` is relative to
    the limit of the group: documents above 1 are outliers. Documents that fail the fixed
    rules are never kept. Repeated rows are judged alike.
    """
    spark = measured.sparkSession
    columns = [c for c in measured.columns if c not in ("distance", "kept")]
    folder = new_work_dir(spark, "quality")
    # The rows are read many times; as a struct their columns cannot clash with the ones used here.
    measured.select(F.struct(*columns).alias("document"), "lang", "source", *_vector()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    groups = _groups(stored).select(F.col("lang").alias("its_lang"), F.col("source").alias("its_source"), "group").checkpoint()
    same = F.col("lang").eqNullSafe(F.col("its_lang")) & F.col("source").eqNullSafe(F.col("its_source"))
    rows = stored.join(small_side(groups), same).drop("its_lang", "its_source", "lang", "source")
    fitted = fit_groups(rows.drop("document")).checkpoint()
    distance = (_distance() / F.col("limit")).alias("distance")
    judged = rows.join(small_side(fitted), "group").select("document.*", distance)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= 1))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return reject_outliers(with_measures(docs)).select("doc_id", *counts, "base_failed", "kept", "distance")
