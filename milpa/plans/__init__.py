"""Named jobs over a folder of landed tables.

Each job reads the tables it needs from ``folder`` and returns the lazy
result DataFrame of one query; optional keyword parameters narrow it the
way the corresponding API route or script does.
"""
