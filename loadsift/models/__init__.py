"""Models fitted on Spark: capacity, change points, latency profiles, failure risk and forecasts."""
