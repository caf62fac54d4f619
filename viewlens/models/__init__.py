"""Models trained on the logs: segments, classifiers, recommendations and forecasts."""
