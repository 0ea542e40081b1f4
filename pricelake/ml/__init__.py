"""Price models: features, training, tuning, evaluation and forecasts."""
