"""Readers and writers: tables, CSV and TFRecord files, and versioned output folders."""
