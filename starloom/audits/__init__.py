"""Data quality audits for the source data and the incrementally loaded warehouse."""
