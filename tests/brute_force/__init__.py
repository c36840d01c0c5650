"""Row-by-row Python reference implementations for queries that cannot be expressed in SQL.

Nothing here imports the library, so errors in its constants are also caught.
"""
