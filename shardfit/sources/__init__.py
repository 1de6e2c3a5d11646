"""Readers for Parquet tables and LIBSVM text, and conversion of DataFrames to labeled examples."""
