"""Readers and writers: Parquet tables, CSV line parsing, URL manifests, warehouse sinks."""
