"""Readers for landed lines, staged records and cipher keys."""
