"""Statistical and machine learning models built on the curated tables."""
