"""Data sources and sinks: landed exports, page dumps, stored tables and CSV files."""
