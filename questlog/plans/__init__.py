"""End-to-end jobs, and every query run over a folder of Parquet tables."""
