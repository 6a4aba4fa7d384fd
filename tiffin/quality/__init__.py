"""Data quality expectations, the quality gate before Gold, and audits of ingested data."""
