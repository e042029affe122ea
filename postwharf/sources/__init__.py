"""I/O layer: input tables, streams, warehouse tables and the shared scratch folder."""
