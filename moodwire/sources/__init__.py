"""Sources and sinks: input tables, topics, the raw zone, CSV files, result tables, the catalog."""
