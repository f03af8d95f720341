"""Prepare a document corpus for training: filter, deduplicate, redact, mix and pack.

Each stage takes all documents that the one before it kept. Stages are stored as
Parquet in the shared checkpoint folder, so a lost executor repeats one stage at most.

Null and empty texts pass all filters: they are not toxic, resemble nothing and hold no
secret; the mix takes none of them, as they have no words. Repeated rows are near
duplicates only if their doc_id differs. An empty table gives empty stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.joins import small_side
from cardpulse.llm.mixing import mix_sources
from cardpulse.llm.near_documents import near_duplicate_documents
from cardpulse.llm.packing import pack_documents
from cardpulse.llm.secrets import find_secrets, redact
from cardpulse.llm.toxicity import toxicity_scores
from cardpulse.session import new_work_dir, read_table


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels table, does not reject."""
    return toxicity_scores(docs, read_table(spark, root, "labels")).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Documents with a null doc_id stay, as do rows that repeat the doc_id that stays.
    """
    found = near_duplicate_documents(docs)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with every secret replaced by a marker."""
    # The barrier keeps the scan from being repeated for every use of its result.
    scanned = docs.withColumn("_secrets", F.explode(F.array(find_secrets(F.col("text")))))
    cleaned = scanned.withColumn("text", redact(F.col("text"), F.col("_secrets")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the source mix takes it."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences.

    Near duplicates are gone by now, so only the copies that the mix takes of one
    document must be kept apart.
    """
    return pack_documents(docs, cluster="doc_id")


def with_other_columns(stage: Stage) -> Stage:
    """A stage that leaves columns beyond those of `documents` as they are, whatever their names."""

    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        aside = {name: f"_other_{i}" for i, name in enumerate(docs.columns) if name not in DOCUMENT_COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(aside), root)
        return kept.withColumnsRenamed({own: name for name, own in aside.items()})

    return run_stage


STAGES = [
    ("toxicity", with_other_columns(drop_toxic)),
    ("near duplicates", with_other_columns(drop_near_duplicates)),
    ("secrets", with_other_columns(redact_secrets)),
    ("source mix", with_other_columns(mix_to_targets)),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
