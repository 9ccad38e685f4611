"""Advantage-play and collusion analytics for blackjack event streams, on Apache Spark."""

__version__ = "0.1.0"
