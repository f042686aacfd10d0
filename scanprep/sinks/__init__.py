"""Writers for tables, image files and keyed tables that support upserts.

Writers never delete data or expose partial output to readers.
"""
