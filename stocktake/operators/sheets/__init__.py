"""Operators for fuel inventory sheets stored in long format, with one row per cell."""
