"""DuckDB SQL fragments shared across queries."""

IS_OCT_IMAGE = (
    "(modality = 'OPT' AND sop_class_uid = '1.2.840.10008.5.1.4.1.1.77.1.5.4')"
)
IS_LEFT_EYE = "contains(laterality, 'L')"
IS_RIGHT_EYE = "(contains(laterality, 'R') AND NOT contains(laterality, 'L'))"

# Defines the `parsed` and `diagnoses` CTEs.
DIAGNOSES = r"""
fields AS (SELECT label_seq, string_split(raw, ',') AS f FROM label_lines),
terms AS (SELECT *, replace(array_to_string(f[4:len(f) - 1], ','), '(disorder)', '') AS term FROM fields),
parsed AS (
    SELECT label_seq, coalesce(contains(term, '|'), false) AS ok,
           CASE WHEN ok THEN f[2] END AS patient_id,
           CASE WHEN ok THEN regexp_replace(split_part(term, '|', 2),
                                            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') END AS label,
           CASE WHEN ok THEN f[-1] END AS subdiscipline
    FROM terms),
diagnoses AS (SELECT * EXCLUDE (ok) FROM parsed WHERE ok)"""

# Adds the CTEs `pairs` (the catalog joined to diagnoses) and `labelled` (the first joined row per OCT file).
LABELLED_FILES = f"""{DIAGNOSES},
pairs AS (SELECT * FROM scan_catalog JOIN diagnoses USING (patient_id) WHERE patient_id <> ''),
labelled AS (
    SELECT * FROM pairs WHERE {IS_OCT_IMAGE}
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY label_seq, row_id) = 1)"""
