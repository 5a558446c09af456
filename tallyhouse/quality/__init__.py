"""Data quality reports: source data profiling, rejected row audits and consistency checks."""
