"""Readers and writers: delivered line tables, CSV folders, warehouse tables, JDBC."""
