"""Readers for the raw tables and for CSV and SVMLight files."""
