"""Models built on the warehouse: artist affinity, user preferences, churn risk and forecasts."""
