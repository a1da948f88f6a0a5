"""DataFrame -> DataFrame operators: curve cleaning and analysis, telemetry means, sweep
decisions, resampling and fits, cross-system comparison, and skew-safe ordering."""
