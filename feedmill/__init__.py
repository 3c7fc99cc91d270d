"""Feedmill: load, enrich, maintain and analyse ad-impression feeds with Spark."""

__version__ = "0.1.0"
