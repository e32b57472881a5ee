"""Writers: CSV exports, intermediate tables, queue tables and log appends."""
