"""Readers for the order flow's tables, files, databases and streams."""
