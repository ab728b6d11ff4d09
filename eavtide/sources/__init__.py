"""Sources and sinks: stored tables, raw job output, landed files and Parquet exports."""
