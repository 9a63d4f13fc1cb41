"""Patient-level and visit-level extract tables that follow the national warehouse's schemas."""
