"""Spark jobs that migrate and retire the sites of a collaboration platform."""
