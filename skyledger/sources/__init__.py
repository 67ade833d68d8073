"""Data sources and sinks: input tables, the landing folder, warehouse tables and exports."""
