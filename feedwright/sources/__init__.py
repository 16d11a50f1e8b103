"""Data sources: Parquet tables, the catalog, file directories, staged text and delivered bundles."""
