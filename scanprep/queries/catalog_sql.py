"""DuckDB reference SQL for the catalog queries."""

from scanprep.queries.study_sql import IS_LEFT_EYE, IS_OCT_IMAGE, IS_RIGHT_EYE

ROUTED_CATALOG = f"""
SELECT row_id, filename, coalesce(patient_id, '') AS patient_id,
       coalesce(sop_class_uid, 'Unknown') AS sop_class_uid, coalesce(modality, 'Unknown') AS modality,
       coalesce(laterality, 'Unknown') AS laterality,
       CASE WHEN modality = 'OP' THEN 'op' WHEN {IS_OCT_IMAGE} THEN 'opt_image'
            WHEN modality = 'OPT' THEN 'opt_other' ELSE 'unrouted' END AS route
FROM scan_catalog"""

CATALOG_AFTER_CSV = """
SELECT row_id, nullif(filename, '') AS filename, nullif(patient_id, '') AS patient_id,
       nullif(sop_class_uid, '') AS sop_class_uid, nullif(modality, '') AS modality,
       nullif(laterality, '') AS laterality
FROM scan_catalog"""

VALUE_COUNTS = """
WITH cells AS (
    SELECT 'laterality' AS field, laterality AS value FROM scan_catalog
    UNION ALL SELECT 'modality', modality FROM scan_catalog
    UNION ALL SELECT 'sop_class_uid', sop_class_uid FROM scan_catalog)
SELECT field, value, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) AS INTEGER) AS position
FROM cells WHERE value IS NOT NULL GROUP BY field, value"""

CATALOG_PAGE = """
SELECT row_number() OVER (ORDER BY filename, row_id) - 1 AS position, row_id, filename, patient_id, modality
FROM scan_catalog WHERE lower(filename) LIKE '%.dcm' ORDER BY position LIMIT 1000 OFFSET 32"""

FILE_LOOKUP = """
SELECT filename, row_id, row_id IS NOT NULL AS found, patient_id, modality, laterality
FROM (SELECT DISTINCT filename FROM manifest_rows WHERE filename IS NOT NULL)
LEFT JOIN scan_catalog USING (filename)"""

OTHER_SCAN_KINDS = f"""
SELECT modality, sop_class_uid, count(*) AS n FROM ({ROUTED_CATALOG}) WHERE route = 'opt_other' GROUP BY ALL"""

EYES_BY_ROUTE = f"""
SELECT route, count(*) FILTER ({IS_LEFT_EYE}) AS n_left, count(*) FILTER ({IS_RIGHT_EYE}) AS n_right
FROM ({ROUTED_CATALOG}) GROUP BY route"""

# Exact counts used to validate the two approximate queries.
EXACT_KEY_PROFILE = """
SELECT modality, count(*) AS n_rows, count(DISTINCT filename) AS n_files, count(DISTINCT patient_id) AS n_patients
FROM scan_catalog GROUP BY ROLLUP (modality) HAVING modality IS NOT NULL OR grouping(modality) = 1"""

EXACT_PATIENT_ROWS = "SELECT patient_id, count(*) AS n FROM scan_catalog WHERE patient_id IS NOT NULL GROUP BY ALL"
