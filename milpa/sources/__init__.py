"""Readers for landed tables, report files, image files and the live stream."""

from milpa.sources.tables import read_table, table_path
