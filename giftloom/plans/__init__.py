"""Side-effect-free DataFrame plans for the curated data model and its data quality checks."""
