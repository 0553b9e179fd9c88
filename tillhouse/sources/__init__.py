"""Readers and writers for CSV feeds, warehouse tables and scratch space."""
