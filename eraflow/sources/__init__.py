"""Reading delivered tables and CSV files, and writing era exports."""
