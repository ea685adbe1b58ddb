"""Standard reports: top tags, year-over-year trends and drivers of answer rate."""
