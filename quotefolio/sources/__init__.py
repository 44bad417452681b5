"""Readers and writers for input directories, warehouse tables, CSV ledgers and databases."""
