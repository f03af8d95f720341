"""cardpulse: card-payment analytics on Spark.

Batch and streaming jobs that turn card, customer, merchant and transaction
records into a deduplicated ledger, counter tables, monthly rollups and
yearly reports. Every job is a DataFrame plan; see the README for the map.
"""

__version__ = "0.1.0"
