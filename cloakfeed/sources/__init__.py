"""Readers for tables, watched folders and the lake."""
