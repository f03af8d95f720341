"""DataFrame-to-DataFrame operators: ledger, dimensions, counters, rollups, rankings, reports."""
