"""Synthetic records from record specs, generated on the executors with repeatable draws."""
