"""Raw landed tables to typed rows (run directories, telemetry samples, test plans,
archived result CSVs), and writers for run records, curves and summaries."""
