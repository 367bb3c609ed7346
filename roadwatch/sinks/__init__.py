"""Writers for the tables, logs and files the jobs produce."""
