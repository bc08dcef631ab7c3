"""Readers and writers for the fleet's input tables, stored Parquet tables, CSV files and databases."""
