"""Data quality checks for the source tables that all reports depend on."""
