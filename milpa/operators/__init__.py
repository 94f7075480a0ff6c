"""Operators grouped by subject; each is a lazy DataFrame function."""
