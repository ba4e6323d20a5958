"""Sources and sinks: input tables, CSV files and deliveries, and job output tables."""
