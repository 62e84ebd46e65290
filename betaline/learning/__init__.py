"""Fitted models: classifiers, clusters, volatility states and anomaly scores."""
