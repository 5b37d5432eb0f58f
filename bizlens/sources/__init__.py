"""Readers for the business tables and for uploaded spreadsheet files."""
