"""Serving layer for the warehouse: views, filter requests and restricted data shares."""
