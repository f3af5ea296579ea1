"""Data marts, panels and metrics built from the curated tables."""
