"""Counter tables as sorted text lines: a key, a tab, and the counter JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import EXPORT_COUNTER_NAMES, day_label


def counter_json() -> Column:
    """The six counters as a JSON object under their export names."""
    return F.to_json(F.struct(*[F.col(ours).alias(name) for name, ours in EXPORT_COUNTER_NAMES]))


def daily_lines(daily: DataFrame) -> DataFrame:
    """(day, line): dd-MMM-yyyy label, tab, counter JSON."""
    return daily.select("day", F.concat_ws("\t", day_label("day"), counter_json()).alias("line"))


def keyed_daily_lines(counters: DataFrame, id_col: str, key_name: str) -> DataFrame:
    """(id, day, line): {key_name: id, date: label} JSON, tab, counter JSON."""
    key = F.to_json(F.struct(F.col(id_col).alias(key_name), day_label("day").alias("date")))
    return counters.select(id_col, "day", F.concat_ws("\t", key, counter_json()).alias("line"))


def write_sorted_lines(lines: DataFrame, sort_cols: list[str], path: str) -> None:
    """Write the line column as text, globally sorted (range-partitioned, then sorted
    within each file), so reading the part files in name order gives sorted lines."""
    lines.orderBy(*sort_cols).select("line").write.mode("errorifexists").text(path)


_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"
_COUNTER_JSON = """json_object('ordersuccesscounter', success_count, 'ordercancelcounter', cancel_count,
                   'orderbelow500', upto_500, 'orderbelow1000', upto_1000,
                   'orderbelow2000', under_2000, 'orderabove2000', from_2000)"""
_COUNTS = """count(*) FILTER (WHERE upper(status) = 'SUCCESS') AS success_count,
             count(*) FILTER (WHERE upper(status) IS DISTINCT FROM 'SUCCESS') AS cancel_count,
             count(*) FILTER (WHERE amount <= 500) AS upto_500,
             count(*) FILTER (WHERE amount > 500 AND amount <= 1000) AS upto_1000,
             count(*) FILTER (WHERE amount > 1000 AND amount < 2000) AS under_2000,
             count(*) FILTER (WHERE amount >= 2000) AS from_2000"""

# Equivalent SQL (DuckDB) for the three exports' lines.
DAILY_COUNTER_EXPORT_SQL = f"""
WITH c AS (SELECT {_DAY} AS day, {_COUNTS} FROM txn_log WHERE event_time IS NOT NULL GROUP BY 1)
SELECT day, strftime(day, '%d-%b-%Y') || chr(9) || CAST({_COUNTER_JSON} AS VARCHAR) AS line FROM c"""
CUSTOMER_DAILY_COUNTER_EXPORT_SQL = f"""
WITH c AS (SELECT customer_id, {_DAY} AS day, {_COUNTS} FROM txn_log WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, day,
       CAST(json_object('customerKey', customer_id, 'date', strftime(day, '%d-%b-%Y')) AS VARCHAR)
       || chr(9) || CAST({_COUNTER_JSON} AS VARCHAR) AS line
FROM c"""
MERCHANT_DAILY_COUNTER_EXPORT_SQL = f"""
WITH c AS (SELECT merchant_id, {_DAY} AS day, {_COUNTS} FROM txn_log WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT merchant_id, day,
       CAST(json_object('merchantKey', merchant_id, 'date', strftime(day, '%d-%b-%Y')) AS VARCHAR)
       || chr(9) || CAST({_COUNTER_JSON} AS VARCHAR) AS line
FROM c"""
