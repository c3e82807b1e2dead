"""Readers and writers for tables, delivered files, code books and versioned outputs."""
