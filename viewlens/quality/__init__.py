"""Data quality audits of the input data, including which records the jobs drop and why."""
