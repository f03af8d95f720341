"""Find license notices: short phrases, and an exact set-similarity join with templates.

A text is read as blocks of words that overlap by half. A block carries a license if
it contains enough of the distinct words of one of its templates. The join finds all
such blocks without comparing every block with every template: template words are
ordered by how often the corpus uses them, rarest first, and a block that reaches the
threshold must hold one of the first few. Its length and the places of that word in
both orders then rule out most of the rest, and what is left is counted exactly.

Everything is a DataFrame operation or a column expression.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.joins import small_side
from cardpulse.session import checkpoint_root, read_table

# Phrases that name a license wherever their words stand one after the other.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Notices and opening sentences of common licenses.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal"),
)
MIN_CONTAINMENT = 0.9
BLOCK_WORDS = 48

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words of text that is not lower-cased yet.
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
STARTS = r"(?i)(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"
ENDS = r"(?![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _standing(phrases: list[str]) -> str:
    """A pattern for any of the phrases, in either letter case and with anything but words between."""
    return STARTS + "(?:" + "|".join(phrase.replace(" ", BETWEEN) for phrase in phrases) + ")" + ENDS


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def _count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(ANY_CASE_WORD)).cast("long")


def named_licenses(text: Column) -> dict[str, Column]:
    """n_words, n_base, first_word, last_word and _base (labels): all places of the phrases in a text."""
    pattern = _standing(list(PHRASES.values()))
    # Plain searches for the phrases' words spare most texts the pattern.
    lowered = F.lower(text)
    worded = (reduce(and_, (lowered.contains(w) for w in sorted(p.split(), key=len, reverse=True))) for p in PHRASES.values())
    named = reduce(or_, worded) & text.rlike(pattern)
    around = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    n_words = _count(text)
    last = n_words - _count(F.element_at(around, -1)) - _count(F.element_at(found, -1))
    labels = [F.when(text.rlike(_standing([phrase])), F.lit(label)) for label, phrase in sorted(PHRASES.items())]
    return {
        "n_words": n_words,
        "n_base": F.when(named, F.size(found)).otherwise(0).cast("long"),
        "first_word": F.when(named, _count(F.get(around, F.lit(0)))),
        "last_word": F.when(named, last),
        "_base": F.when(named, F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")),
    }


def _word_order(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Place of each template word in the order of its number of uses in the corpus, rarest first."""
    words = docs.select(F.explode(F.split(F.translate("text", UPPER, LOWER), BETWEEN)).alias("word"))
    uses = {row["word"]: row["count"] for row in words.where(F.col("word").isin(vocabulary)).groupBy("word").count().collect()}
    return {word: place for place, word in enumerate(sorted(vocabulary, key=lambda w: (uses.get(w, 0), w)))}


def template_blocks(docs: DataFrame, min_containment: float = MIN_CONTAINMENT, block: int = BLOCK_WORDS) -> DataFrame:
    """doc_id, text_hash, first_word, label and containment of every block that meets the threshold.

    Blocks have `block` words and start every half block, so a notice of up to half a
    block lies in one as a whole. Null texts have none.
    """
    checkpoint_root(docs.sparkSession)
    vocabulary = sorted({word for _, text in TEMPLATES for word in text.split()})
    order = _word_order(docs, vocabulary)
    rows = []
    for label, text in TEMPLATES:
        places = sorted({order[word] for word in text.split()})
        need = ceil(min_containment * len(places) - 1e-9)
        rows += [(place, at, places, need, label) for at, place in enumerate(places[: len(places) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(rows, "word int, at int, template array<int>, need int, label string")
    rare = sorted({vocabulary_word for vocabulary_word, place in order.items() if place in {row[0] for row in rows}})

    candidates = docs.where(F.col("text").rlike(_standing(rare))).select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    half = block // 2
    starts = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size("words") / half).cast("int") - 2, F.lit(0))), lambda i: i * half)
    place_of = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    # A block as the ordered places of its template words.
    blocks = candidates.select("doc_id", "text_hash", "words", F.explode(starts).alias("first_word")).select(
        "doc_id", "text_hash", "first_word",
        F.array_sort(F.array_distinct(F.array_compact(F.transform(F.slice("words", F.col("first_word") + 1, F.lit(block)), lambda w: F.element_at(place_of, w))))).alias("places"),
    )
    entries = blocks.select("*", F.posexplode("places").alias("block_at", "word"))
    shared = entries.join(F.broadcast(prefixes), "word")
    long_enough = F.size("places") >= F.col("need")
    room = F.least(F.size("places") - F.col("block_at"), F.size("template") - F.col("at")) >= F.col("need")
    common = F.size(F.array_intersect("places", "template"))
    return (
        shared.where(long_enough & room)
        .where(common >= F.col("need"))
        .select("doc_id", "text_hash", "first_word", "label", (common / F.size("template")).alias("containment"))
        .distinct()
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, n_base, first_word, last_word, base_labels, labels and score.

    Needs doc_id and text; columns with the result names are replaced, and
    names that begin with an underscore are reserved. Null texts count
    as empty: no words, no labels, score 0. The score is 1 where a phrase names a
    license, else the largest containment of a template in a block, or 0. Rows that
    repeat a doc_id are told apart by their text.
    """
    results = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    docs = docs.drop(*results).withColumn("text", F.coalesce("text", F.lit("")))
    found = template_blocks(docs).groupBy("doc_id", "text_hash").agg(F.collect_set("label"), F.max("containment"))
    found = found.toDF("_id", "_hash", "_more", "_containment")
    named = docs.withColumns(named_licenses(F.col("text")) | {"_text_hash": F.xxhash64("text")})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    labels = F.array_sort(F.array_union("_base", F.coalesce("_more", F.array().cast("array<string>"))))
    return (
        named.join(small_side(found.checkpoint()), same, "left")
        .withColumns({
            "base_labels": F.array_join(F.array_sort("_base"), ","),
            "labels": F.array_join(labels, ","),
            "score": F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_containment", F.lit(0.0))),
        })
        .drop("_id", "_hash", "_text_hash", "_more", "_containment", "_base")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = license_labels(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
