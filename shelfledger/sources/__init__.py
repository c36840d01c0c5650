"""Readers that load landed tables, files, archives and feed pages into DataFrames."""
