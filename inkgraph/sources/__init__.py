"""Readers and writers: Parquet tables, raw text corpora, edge-list files and text results."""
