"""Readers and writers for delivered files, input tables and the tables that jobs maintain."""
