"""Structured Streaming jobs: event routing and landing, change feeds and the live inventory."""
