"""Operators on the catalog and the report layouts of a BI estate."""
