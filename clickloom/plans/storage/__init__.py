"""Table maintenance jobs: wide-column storage and post-load data quality checks."""
