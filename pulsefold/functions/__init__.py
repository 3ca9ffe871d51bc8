"""Column-level helpers: JSON values, numbers, statistics and text."""
