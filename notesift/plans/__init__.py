"""End-to-end jobs: each reads input tables, applies operators and writes the result."""
