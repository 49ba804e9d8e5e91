"""Spark ML models for pattern mining and prediction on the platform's tables."""
