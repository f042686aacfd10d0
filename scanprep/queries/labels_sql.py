"""DuckDB SQL for the label queries. These statements use the many-to-many join that the Spark jobs avoid."""

from scanprep.queries.study_sql import (
    DIAGNOSES,
    IS_LEFT_EYE,
    IS_OCT_IMAGE,
    IS_RIGHT_EYE,
    LABELLED_FILES,
)

PARSED_LINES = f"WITH {DIAGNOSES} SELECT * FROM parsed"

LABEL_FREQUENCIES = f"""
WITH {DIAGNOSES}
SELECT label, count(*) AS n_records, count(DISTINCT nullif(patient_id, '')) AS n_patients,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS position
FROM diagnoses GROUP BY label"""

MULTI_DIAGNOSIS_PATIENTS = f"""
WITH {DIAGNOSES}
SELECT patient_id, count(*) AS n_records, list(label ORDER BY label_seq) AS labels
FROM diagnoses WHERE patient_id <> '' GROUP BY patient_id HAVING count(*) > 1"""

LABEL_PAIRS = f"""
WITH {LABELLED_FILES}
SELECT label_seq, row_id, patient_id, label, filename, modality, laterality FROM pairs"""

FIRST_LABELS = f"""
WITH {LABELLED_FILES}
SELECT filename, row_id, patient_id, laterality, label_seq, label FROM labelled"""

SUPPORTED_FILES = (
    f"{FIRST_LABELS} WHERE label <> '' QUALIFY count(*) OVER (PARTITION BY label) >= 30"
)

CLASS_SUPPORT = f"""
WITH {LABELLED_FILES},
sizes AS (SELECT label, count(*) AS n_files FROM labelled WHERE label <> '' GROUP BY label)
SELECT *, n_files >= 30 AS kept, count(*) OVER this_large AS classes_at_threshold,
       CAST(sum(n_files) OVER this_large AS BIGINT) AS files_at_threshold
FROM sizes WINDOW this_large AS (ORDER BY n_files DESC)"""

JOIN_COVERAGE = f"""
WITH {LABELLED_FILES},
scanned AS (SELECT patient_id FROM scan_catalog WHERE patient_id <> ''),
diagnosed AS (SELECT patient_id FROM diagnoses WHERE patient_id <> '')
SELECT (SELECT count(*) FROM scan_catalog) AS catalog_rows,
       (SELECT count(*) FROM diagnoses) AS diagnosis_rows,
       (SELECT count(*) FROM pairs) AS joined_rows,
       (SELECT count(DISTINCT filename) FROM scan_catalog) AS catalog_files,
       (SELECT count(DISTINCT filename) FROM pairs) AS matched_files,
       (SELECT count(*) FROM (FROM scanned INTERSECT FROM diagnosed)) AS matched_patients,
       (SELECT count(*) FROM (FROM scanned EXCEPT FROM diagnosed)) AS unlabelled_patients,
       (SELECT count(*) FROM (FROM diagnosed EXCEPT FROM scanned)) AS unscanned_patients"""

SOURCE_PROFILE = f"""
WITH {LABELLED_FILES},
sources AS (SELECT unnest(['catalog_files', 'catalog_patients', 'audit_files', 'diagnoses', 'joined']) AS source),
keyed AS (
    SELECT 'catalog_files' AS source, filename AS key FROM scan_catalog
    UNION ALL SELECT 'catalog_patients', patient_id FROM scan_catalog
    UNION ALL SELECT 'audit_files', filename FROM audit_rows
    UNION ALL SELECT 'diagnoses', patient_id FROM diagnoses
    UNION ALL SELECT 'joined', filename FROM pairs),
counts AS (SELECT source, key, count(*) AS n FROM keyed GROUP BY ALL)
SELECT source, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(key) AS n_keys,
       count(key) FILTER (n > 1) AS n_repeated_keys
FROM sources LEFT JOIN counts USING (source) GROUP BY source"""

DATASET_FUNNEL = f"""
WITH {LABELLED_FILES}
SELECT 'catalog_rows' AS stage, 1 AS position, count(*) AS n FROM scan_catalog
UNION ALL SELECT 'oct_rows', 2, count(*) FROM scan_catalog WHERE {IS_OCT_IMAGE}
UNION ALL SELECT 'oct_files', 3, count(DISTINCT filename) FROM scan_catalog WHERE {IS_OCT_IMAGE}
UNION ALL SELECT 'joined_rows', 4, count(*) FROM pairs WHERE {IS_OCT_IMAGE}
UNION ALL SELECT 'labelled_files', 5, count(*) FROM labelled
UNION ALL SELECT 'supported_files', 6, count(*) FROM labelled
    WHERE label IN (SELECT label FROM labelled WHERE label <> '' GROUP BY label HAVING count(*) >= 30)"""

PATIENT_OVERVIEW = f"""
WITH {DIAGNOSES},
scanned AS (
    SELECT patient_id, count(DISTINCT filename) AS n_files,
           count(DISTINCT filename) FILTER ({IS_OCT_IMAGE}) AS n_oct,
           count(DISTINCT filename) FILTER (modality = 'OP') AS n_photos,
           count(DISTINCT filename) FILTER ({IS_LEFT_EYE}) AS n_left,
           count(DISTINCT filename) FILTER ({IS_RIGHT_EYE}) AS n_right
    FROM scan_catalog WHERE patient_id <> '' GROUP BY patient_id)
SELECT scanned.*, count(label_seq) AS n_diagnoses, arg_min(label, label_seq) AS first_label
FROM scanned LEFT JOIN diagnoses USING (patient_id) GROUP BY ALL"""

OVERRIDDEN_DIAGNOSES = f"""
WITH {DIAGNOSES},
hidden AS (
    SELECT DISTINCT patient_id, arg_min(label, label_seq) OVER (PARTITION BY patient_id) AS kept_label,
           label AS dropped_label
    FROM diagnoses WHERE patient_id <> '' QUALIFY kept_label <> dropped_label),
files AS (SELECT DISTINCT patient_id, filename FROM scan_catalog WHERE {IS_OCT_IMAGE})
SELECT kept_label, dropped_label, count(DISTINCT patient_id) AS n_patients, count(filename) AS n_files
FROM hidden LEFT JOIN files USING (patient_id) GROUP BY ALL"""
