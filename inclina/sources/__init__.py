"""Readers for inputs and delivered files, and writers for tables, score files and matrix files."""
