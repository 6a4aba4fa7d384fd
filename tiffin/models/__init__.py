"""Delivery time, cancellation and demand models trained on Silver data."""
