"""Point-in-time correct model features, serving tables and feature monitoring."""
