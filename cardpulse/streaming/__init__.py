"""Structured Streaming jobs: message archive, dimension upserts, ledger with live tables."""
