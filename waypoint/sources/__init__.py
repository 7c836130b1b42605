"""Sources and sinks: delimited files, catalog tables and the raw landing zone."""
