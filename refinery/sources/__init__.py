"""Sources and sinks: raw table reads, landing-file ingestion, and the layered table store."""
