"""Column expressions shared by the operators: status, bands, calendar keys, JSON."""
