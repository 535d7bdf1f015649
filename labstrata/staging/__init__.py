"""Persistent staging: append-only spreadsheet and usage report histories, plus reference lists."""
