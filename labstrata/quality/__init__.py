"""Data quality audits for issues that would cause load failures or silent data loss."""
