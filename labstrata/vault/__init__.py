"""Data Vault models: hubs (business keys), links (relationships) and satellites (history)."""
