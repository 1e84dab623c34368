"""Readers for record tables, export lines and message topics."""
