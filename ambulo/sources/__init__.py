"""Sources: reading delivered files and warehouse tables."""
