"""Writers for CSV exports, database tables and Parquet tables."""
