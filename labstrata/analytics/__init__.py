"""Analyses of identity, storage and run durations across the lab's systems."""
