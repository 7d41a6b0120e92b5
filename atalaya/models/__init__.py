"""Forecasting, clustering, association mining and classification."""
