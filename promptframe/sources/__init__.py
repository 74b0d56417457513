"""Readers for the input tables, with declared schemas, and their cleaned views."""
