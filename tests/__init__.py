"""Tests for labstrata."""
