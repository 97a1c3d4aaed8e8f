"""Reports on the feature and scored tables, and data quality checks on the raw feeds."""
