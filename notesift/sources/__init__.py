"""Read input tables, write output tables and locate the shared working directory."""
