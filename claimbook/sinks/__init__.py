"""Data sinks: versioned folders, Brazilian-format CSV and the warehouse tables."""
