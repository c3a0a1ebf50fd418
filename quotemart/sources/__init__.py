"""Readers and writers for tables, landed files, vendor responses and databases."""
