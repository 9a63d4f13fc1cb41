"""Source data quality checks, so that clinics can fix the issues the extracts work around."""
