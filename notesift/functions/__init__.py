"""Column-level functions. None of them triggers a shuffle."""
