"""Read-only analyses of files, series, training logs and forecasts."""
