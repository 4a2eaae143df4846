"""Sources and sinks: file datasets, landing folders and versioned tables."""
