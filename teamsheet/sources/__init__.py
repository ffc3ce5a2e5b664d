"""Sources and sinks: declared schemas, table readers and CSV/text writers."""
