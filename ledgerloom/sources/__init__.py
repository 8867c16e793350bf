"""Readers and writers for input tables, document files, CSV, stored tables and databases."""
