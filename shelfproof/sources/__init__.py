"""Readers for tables, landed workbooks and feed pages, always with an explicit schema."""
