"""DuckDB reference SQL for the archive queries that do not require DICOM parsing."""

_SCANS = """
scans AS (
    SELECT object_key AS path, string_split(object_key, '/')[-1] AS filename, content
    FROM archive_objects WHERE lower(object_key) LIKE '%.dcm')"""

NAME_COLLISIONS = f"""
WITH {_SCANS}
SELECT path, filename, count(*) OVER same_name AS n_objects, min(path) OVER same_name AS first_path,
       content = arg_min(content, path) OVER same_name AS same_as_first
FROM scans WINDOW same_name AS (PARTITION BY filename) QUALIFY n_objects > 1"""

ALLOWED_FILES = f"""
WITH {_SCANS},
allowed AS (
    SELECT path, filename || '_middle_slice_rgb.png' AS image_name
    FROM scans WHERE filename IN (SELECT filename FROM manifest_rows))
SELECT *, image_name NOT IN (SELECT image_name FROM slice_images) AS pending FROM allowed"""
