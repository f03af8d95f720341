"""Sources and sinks: CSV files, topic messages, the text archive, report files."""
