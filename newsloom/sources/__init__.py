"""Readers for landed tables, raw files and HTTP endpoints."""
