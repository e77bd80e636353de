"""Writers for Parquet tables, CSV summaries and individually named text files."""
