"""DataFrame-in, DataFrame-out jobs over telemetry tables."""
