"""Operators that prepare BI datasets for migration to a SQL warehouse."""
