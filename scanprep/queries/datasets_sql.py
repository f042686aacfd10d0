"""DuckDB reference SQL for the dataset query results that do not depend on random sampling."""

from scanprep.queries.study_sql import IS_OCT_IMAGE, LABELLED_FILES

DATASET_FILES = f"""
WITH {LABELLED_FILES}
SELECT filename, patient_id, label, subdiscipline, laterality FROM labelled
WHERE label <> '' QUALIFY count(*) OVER (PARTITION BY label) >= 30"""

SPLIT_COUNTS = f"""
WITH {LABELLED_FILES},
files AS (
    SELECT CASE WHEN modality = 'OP' THEN 'op' ELSE 'opt_image' END AS dataset, filename,
           arg_min(label, label_seq) AS label
    FROM pairs WHERE modality = 'OP' OR {IS_OCT_IMAGE} GROUP BY ALL),
sizes AS (SELECT dataset, label, count(*) AS n FROM files WHERE label <> '' GROUP BY ALL HAVING n >= 30),
totals AS (
    SELECT dataset, sum(n) AS n_all, CAST(ceil((1 - 0.7::DOUBLE) * n_all) AS HUGEINT) AS n_rest,
           n_all - n_rest AS to_train, n_rest // 2 AS to_val
    FROM sizes GROUP BY dataset),
trained AS (
    SELECT *, n * to_train // n_all + CAST(
               row_number() OVER (PARTITION BY dataset ORDER BY n * to_train % n_all DESC, label)
               <= to_train - sum(n * to_train // n_all) OVER (PARTITION BY dataset) AS INTEGER) AS train
    FROM sizes JOIN totals USING (dataset)),
validated AS (
    SELECT *, (n - train) * to_val // n_rest + CAST(
               row_number() OVER (PARTITION BY dataset ORDER BY (n - train) * to_val % n_rest DESC, label)
               <= to_val - sum((n - train) * to_val // n_rest) OVER (PARTITION BY dataset) AS INTEGER) AS val
    FROM trained)
SELECT dataset, label, unnest(['train', 'val', 'test']) AS split_name,
       CAST(unnest([train, val, n - train - val]) AS BIGINT) AS n_files
FROM validated"""

SPLITS_AFTER_CSV = """
SELECT split_name, nullif(filename, '') AS filename, nullif(patient_id, '') AS patient_id,
       nullif(label, '') AS label, nullif(subdiscipline, '') AS subdiscipline,
       nullif(sop_class_uid, '') AS sop_class_uid, nullif(modality, '') AS modality,
       nullif(laterality, '') AS laterality
FROM split_rows"""

SPLIT_SUMMARY = """
SELECT split_name, count(*) AS n_rows, count(*) / (SELECT nullif(count(*), 0) FROM split_rows) AS share,
       count(DISTINCT filename) AS n_files, count(DISTINCT patient_id) AS n_patients,
       count(DISTINCT label) AS n_classes
FROM split_rows GROUP BY ROLLUP (split_name)"""

CLASS_SPLIT_MATRIX = """
SELECT label, count(*) FILTER (split_name = 'train') AS train, count(*) FILTER (split_name = 'val') AS val,
       count(*) FILTER (split_name = 'test') AS test
FROM split_rows WHERE label IS NOT NULL AND split_name IN ('train', 'val', 'test') GROUP BY label"""

IMAGE_COVERAGE = """
WITH wanted AS (
    SELECT DISTINCT split_name, label, string_split(filename, '/')[-1] || '_middle_slice_rgb.png' AS image_name
    FROM split_rows WHERE label IS NOT NULL)
SELECT split_name, label, count(*) AS n_files, count(content) AS n_found,
       count(*) FILTER (octet_length(content) = 0) AS n_empty, n_files - n_found AS n_missing,
       n_found / n_files AS coverage
FROM wanted LEFT JOIN slice_images USING (image_name) GROUP BY split_name, label"""
