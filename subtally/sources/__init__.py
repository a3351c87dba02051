"""Readers for billing platform data: JSON and CSV deliveries, and text exports."""
