"""Readers that load tables and CSV files into the behaviour log schema."""
