"""End-to-end jobs over venue feeds, interval estimates, the book catalogue, people and synthetic data."""
