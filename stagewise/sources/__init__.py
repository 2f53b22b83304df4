"""I/O for input tables, CSV and JSON files, warehouse tables and shared scratch space."""
