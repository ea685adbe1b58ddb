"""Data quality checks for every model, and audits that list the failing rows."""
