"""Reports, data quality checks and models built on the synced tables and landed exports."""
