"""Data sources and sinks: landing folders, warehouse tables, the catalog and databases."""
