"""Compare each query with its reference SQL on the sample study and on a small study of edge cases."""

import pytest

from scanprep.queries import (
    archive,
    archive_sql,
    audit,
    audit_sql,
    catalog,
    catalog_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    labels,
    labels_sql,
)
from tests.support.checks import assert_matches_sql, assert_scalable_plan

CASES = [
    (archive.archive_name_collisions, archive_sql.NAME_COLLISIONS),
    (archive.allowlist_filter, archive_sql.ALLOWED_FILES),
    (audit.parse_patient_names, audit_sql.PATIENT_NAMES),
    (audit.audit_eligibility, audit_sql.ELIGIBILITY),
    (audit.audit_group_counts, audit_sql.GROUP_COUNTS),
    (audit.duplicate_audit_rows, audit_sql.DUPLICATE_ROWS),
    (audit.extraction_backlog, audit_sql.BACKLOG),
    (catalog.route_catalog, catalog_sql.ROUTED_CATALOG),
    (catalog.catalog_csv_round_trip, catalog_sql.CATALOG_AFTER_CSV),
    (catalog.catalog_value_counts, catalog_sql.VALUE_COUNTS),
    (catalog.other_scan_kinds, catalog_sql.OTHER_SCAN_KINDS),
    (catalog.eyes_by_route, catalog_sql.EYES_BY_ROUTE),
    (catalog.take_catalog_rows, catalog_sql.CATALOG_PAGE),
    (catalog.lookup_files, catalog_sql.FILE_LOOKUP),
    (datasets.dataset_split_counts, datasets_sql.SPLIT_COUNTS),
    (datasets.split_folder_round_trip, datasets_sql.SPLITS_AFTER_CSV),
    (datasets.split_summary, datasets_sql.SPLIT_SUMMARY),
    (datasets.class_split_matrix, datasets_sql.CLASS_SPLIT_MATRIX),
    (datasets.image_coverage_by_class, datasets_sql.IMAGE_COVERAGE),
    (evaluation.decode_logits, evaluation_sql.DECODED_LOGITS),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.per_class_measures, evaluation_sql.PER_CLASS_METRICS),
    (evaluation.accuracy_scores, evaluation_sql.ACCURACY_SCORES),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC),
    (evaluation.loss_history, evaluation_sql.LOSS_HISTORY),
    (evaluation.best_epoch_report, evaluation_sql.BEST_EPOCHS),
    (evaluation.accuracy_by_eye, evaluation_sql.ACCURACY_BY_EYE),
    (evaluation.evaluate_predictions, evaluation_sql.METRIC_REPORT),
    (evaluation.patient_predictions, evaluation_sql.PATIENT_PREDICTIONS),
    (labels.parse_label_lines, labels_sql.PARSED_LINES),
    (labels.label_frequencies, labels_sql.LABEL_FREQUENCIES),
    (labels.multi_diagnosis_patients, labels_sql.MULTI_DIAGNOSIS_PATIENTS),
    (labels.join_labels, labels_sql.LABEL_PAIRS),
    (labels.first_label_per_file, labels_sql.FIRST_LABELS),
    (labels.class_support, labels_sql.CLASS_SUPPORT),
    (labels.supported_files, labels_sql.SUPPORTED_FILES),
    (labels.label_join_coverage, labels_sql.JOIN_COVERAGE),
    (labels.data_check_report, labels_sql.SOURCE_PROFILE),
    (labels.dataset_funnel, labels_sql.DATASET_FUNNEL),
    (labels.patient_overview, labels_sql.PATIENT_OVERVIEW),
    (labels.overridden_diagnoses, labels_sql.OVERRIDDEN_DIAGNOSES),
]

parametrize_queries = pytest.mark.parametrize(
    "query, sql", CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_queries
def test_query_matches_sql_on_sample_study(spark, sample_study, query, sql):
    result = query(spark, sample_study)
    assert_scalable_plan(result)
    assert_matches_sql(result, sql, sample_study)


@parametrize_queries
def test_query_matches_sql_on_edge_cases_without_broadcast(
    spark, awkward_study, no_broadcast, query, sql
):
    assert_matches_sql(query(spark, awkward_study), sql, awkward_study)
