"""Ledger-to-rollups build and the yearly report job.

The enriched ledger is written once as a table (a durable cut in the plan),
the three monthly rollups are built from it and written partitioned by
(year, month), and the yearly job reads one year of each rollup only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import rankings, reports, rollups
from cardpulse.operators.enrich import enrich_transactions
from cardpulse.operators.ledger import dedup_transactions
from cardpulse.sources import keyed_table


@dataclass(frozen=True)
class RollupTables:
    """Where one build wrote the enriched ledger and its three rollups."""

    root: str

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched_ledger"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def write_enriched_ledger(
    log: DataFrame, card_feed: DataFrame, holder_feed: DataFrame, path: str
) -> None:
    """Dedup the log, attach bank and gender, and store the result."""
    enriched = enrich_transactions(dedup_transactions(log), card_feed, holder_feed)
    enriched.write.mode("errorifexists").parquet(path)


ROLLUP_BUILDERS = {
    "bank_merchant_monthly": rollups.bank_merchant_monthly,
    "merchant_gender_monthly": rollups.merchant_gender_monthly,
    "merchant_gender_segment_monthly": rollups.merchant_gender_segment_monthly,
}


def build_rollups(
    spark: SparkSession,
    log: DataFrame,
    card_feed: DataFrame,
    holder_feed: DataFrame,
    root: str,
    names: list[str] | None = None,
) -> RollupTables:
    """Build monthly rollups (all three by default) and write them partitioned by month.

    When several rollups are built, the enriched ledger they share is written
    once and read back by each; a single rollup is built straight from it.
    """
    tables = RollupTables(root)
    names = list(ROLLUP_BUILDERS) if names is None else names
    if len(names) > 1:
        write_enriched_ledger(log, card_feed, holder_feed, tables.enriched)
        enriched = spark.read.parquet(tables.enriched)
    else:
        enriched = enrich_transactions(dedup_transactions(log), card_feed, holder_feed)
    for name in names:
        rollups.write_rollup(ROLLUP_BUILDERS[name](enriched), tables.path(name))
    return tables


def year_of(spark: SparkSession, tables: RollupTables, name: str, year: int) -> DataFrame:
    """One year of a rollup, built at once or kept up to date in slices; reads that year's folders only."""
    if keyed_table.current_state(spark, tables.path(name)):
        return keyed_table.read_keyed(spark, tables.path(name), rollups.ROLLUP_COLUMNS[name]).where(F.col("year") == year)
    return rollups.scan_rollup_year(spark, tables.path(name), name, year)


def yearly_reports(
    spark: SparkSession, tables: RollupTables, year: int, k: int = 5, s: int = 5, top_n: int = 4
) -> dict[str, DataFrame]:
    """The yearly job's outputs: two rankings and five reports, as lazy DataFrames."""
    bmm = year_of(spark, tables, "bank_merchant_monthly", year)
    mgm = year_of(spark, tables, "merchant_gender_monthly", year)
    mgsm = year_of(spark, tables, "merchant_gender_segment_monthly", year)
    return {
        "top_banks": rankings.top_banks(bmm, k),
        "top_merchants": rankings.top_merchants(bmm, k),
        "bank_merchant_concentration": reports.bank_merchant_concentration(bmm, top_n),
        "top_merchant_quarterly": reports.top_merchant_quarterly(bmm, k),
        "top_merchant_segment_monthly": reports.top_merchant_segment_monthly(bmm, k, s),
        "top_merchant_gender": reports.top_merchant_gender(mgm, bmm, k),
        "top_merchant_gender_segment": reports.top_merchant_gender_segment(mgsm, bmm, k),
    }


def write_yearly_reports(
    spark: SparkSession, tables: RollupTables, year: int, out_dir: str, **params: int
) -> dict[str, str]:
    """Run the yearly job and write each output as Parquet under out_dir/year=YYYY/."""
    written = {}
    for name, df in yearly_reports(spark, tables, year, **params).items():
        path = f"{out_dir}/year={year}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = path
    return written
