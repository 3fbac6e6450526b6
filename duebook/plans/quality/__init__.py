"""Data quality checks on the source tables and audits of the cleaning rules."""
