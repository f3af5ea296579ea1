"""Data quality reports on what ingestion and cleaning drop, repair or leave unvalidated."""
