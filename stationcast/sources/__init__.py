"""Sources and sinks: stored tables, raw export files, synthetic data and shared storage."""
