"""Curate, audit and analyse scraped crowdfunding data with Apache Spark."""

__version__ = "0.1.0"
