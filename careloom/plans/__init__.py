"""End-to-end jobs that publish multiple tables in dependency order."""
