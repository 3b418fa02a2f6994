"""Writers: tables, Parquet folders, warehouse formats, messages and the batch log."""
