"""Spark MLlib models trained on player behaviour."""
