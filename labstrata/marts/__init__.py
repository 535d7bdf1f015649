"""Denormalized data marts for downstream consumers, fully refreshed from the vault on each build."""
