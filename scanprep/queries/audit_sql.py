"""DuckDB reference SQL for the audit queries."""

from scanprep.queries.study_sql import IS_OCT_IMAGE

VISIT_SUCCEEDED = "coalesce(has_pixel_array AND (modality = 'OPT' AND ndim = 3 OR modality = 'OP' AND ndim = 2), false)"

PATIENT_NAMES = """
SELECT DISTINCT audit_id, split_part(coalesce(patient_name, ''), '^', 1) AS patient_id,
       split_part(coalesce(patient_name, ''), '^', 2) AS doctor_id,
       patient_id || '-' || coalesce(laterality, '') AS record_name
FROM audit_rows"""

ELIGIBILITY = f"""
SELECT DISTINCT audit_id, filename,
       CASE WHEN modality IS NULL OR modality NOT IN ('OPT', 'OP') THEN 'wrong_modality'
            WHEN has_pixel_array IS NOT TRUE THEN 'no_pixels'
            WHEN NOT {VISIT_SUCCEEDED} THEN 'wrong_rank' ELSE 'eligible' END AS reason,
       CASE WHEN modality = 'OPT' THEN reason ELSE 'wrong_modality' END AS reason_opt_only
FROM audit_rows WHERE filename IS NOT NULL"""

GROUP_COUNTS = """
SELECT modality, sop_class_uid, has_pixel_array, count(*) AS n FROM audit_rows
WHERE modality IS NOT NULL AND sop_class_uid IS NOT NULL AND has_pixel_array IS NOT NULL GROUP BY ALL"""

DUPLICATE_ROWS = """
SELECT audit_id, run_name, filename, modality, patient_name, count(*) OVER (PARTITION BY filename) AS n_rows
FROM audit_rows WHERE filename IS NOT NULL QUALIFY n_rows > 1"""

BACKLOG = f"""
WITH wanted AS (
    SELECT filename, arg_min(modality, row_id) AS modality FROM scan_catalog
    WHERE modality = 'OP' OR {IS_OCT_IMAGE} GROUP BY filename),
visits AS (SELECT DISTINCT filename, audit_id, logged_at, {VISIT_SUCCEEDED} AS succeeded FROM audit_rows)
SELECT filename, modality, CASE WHEN count(audit_id) = 0 THEN 'never_visited' ELSE 'rejected' END AS state,
       count(audit_id) AS n_visits, max(logged_at) AS last_logged_at
FROM wanted LEFT JOIN visits USING (filename)
GROUP BY filename, modality HAVING bool_or(succeeded) IS NOT TRUE"""
