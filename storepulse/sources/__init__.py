"""Readers and writers for stored tables, delivered files and documents."""
