"""Data sources and sinks: landed files, warehouse tables, exports and databases."""
