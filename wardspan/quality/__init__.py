"""Data quality checks to run on the source data before relying on study results."""
