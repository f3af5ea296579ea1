"""Individual build steps exposed as queries, for tracing the lineage of a file, row or value."""
