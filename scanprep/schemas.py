"""Explicit schemas. Schema inference is never used because it would turn the patient ID ``007`` into 7."""

from pyspark.sql.types import StructType

CATALOG_FIELDS = "filename string, patient_id string, sop_class_uid string, modality string, laterality string"
CATALOG = f"path string, {CATALOG_FIELDS}, route string, error string"
MANIFEST = "line_id bigint, filename string"
LABEL_LINES = "label_seq bigint, raw string"
DIAGNOSES = "label_seq bigint, patient_id string, label string, subdiscipline string"
ORDER_COLUMNS = ("row_id", "line_id", "label_seq")
SPLIT_FILE = (
    "filename string, patient_id string, label string, subdiscipline string, "
    "sop_class_uid string, modality string, laterality string"
)

# Schemas of the tables in a study's data folder. Each table is one Parquet file or folder.
STUDY_TABLES = {
    "archive_objects": "object_key string, modified_at timestamp, content binary",
    "manifest_rows": "line_id bigint, manifest string, filename string",
    "scan_catalog": f"row_id bigint, {CATALOG_FIELDS}, listed_at timestamp",
    "audit_rows": (
        "audit_id bigint, run_name string, logged_at timestamp, page int, filename string, status string, "
        "modality string, sop_class_uid string, laterality string, patient_name string, "
        "has_pixel_array boolean, ndim int"
    ),
    "label_lines": LABEL_LINES,
    "label_workbooks": "path string, modified_at timestamp, content binary",
    "label_aliases": "label string, short_label string",
    "split_rows": f"split_name string, {SPLIT_FILE}",
    "slice_images": "image_name string, modified_at timestamp, content binary",
    "tree_images": "path string, content binary",
    "model_head": "class_name string, bias double, weights array<double>",
    "model_outputs": (
        "filename string, run_name string, epoch int, split_name string, y_true int, "
        "logits array<float>, scored_at timestamp"
    ),
    "vision_checkpoint": "name string, class_names array<string>, network binary, forward binary, backward binary",
    "vision_weights": "name string, shape array<int>, numbers array<float>",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Maps CSV headers from legacy pandas tooling to the column names used here.
LEGACY_HEADINGS = {
    "Filename": "filename",
    "PatientID": "patient_id",
    "PatientName": "patient_name",
    "SOPClassUID": "sop_class_uid",
    "Modality": "modality",
    "Laterality": "laterality",
    "Status": "status",
    "studyid": "patient_id",
    "disease_en": "label",
}


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names
