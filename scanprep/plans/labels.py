"""Jobs that import diagnosis workbooks into label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanprep.operators.labels import (
    select_valid_diagnoses,
    malformed_records,
    merge_diagnoses,
    parse_labels,
)
from scanprep.operators.ordering import number_rows
from scanprep.session import materialize
from scanprep.sinks.keyed import KeyedTable
from scanprep.sinks.tables import publish, write_tables
from scanprep.sources.files import open_files
from scanprep.sources.tables import read_input
from scanprep.sources.workbooks import read_label_sheets

SHEET_ORDER = ["path", "sheet_row"]
STORED_DIAGNOSES_SCHEMA = (
    "patient_id string, label string, subdiscipline string, source string, position int"
)


def import_workbooks(spark: SparkSession, workbooks: str, out: str) -> DataFrame:
    """Parse a folder of workbooks into a label table, preserving sheet order.

    Writes all ``records`` as Parquet, plus the CSV tables ``labels`` (valid records),
    ``malformed_records`` and ``unreadable_workbooks``. Returns all records.
    """
    cells_df, errors_df = _read_workbooks(spark, workbooks)
    numbered_df = number_rows(cells_df, SHEET_ORDER, "label_seq").select(
        *SHEET_ORDER, "label_seq", "raw"
    )
    parsed_df = publish(parse_labels(numbered_df), f"{out}/records")
    write_tables(
        out,
        labels=select_valid_diagnoses(parsed_df),
        malformed_records=malformed_records(parsed_df),
        unreadable_workbooks=errors_df,
    )
    return parsed_df


def get_diagnoses_table(spark: SparkSession, out: str) -> KeyedTable:
    """Return the table of distinct diagnoses per patient, where ``position`` gives their order for that patient."""
    return KeyedTable(
        spark, f"{out}/diagnoses", STORED_DIAGNOSES_SCHEMA, ["patient_id", "label"]
    )


def store_master_sheet(spark: SparkSession, lines: str, out: str) -> DataFrame:
    """Initialize the ``diagnoses`` table from the lines of the master sheet.

    Writes invalid lines to ``malformed_lines``. Returns the stored table.
    """
    table = get_diagnoses_table(spark, out)
    parsed_df = parse_labels(read_input(spark, lines, order_col="label_seq"))
    write_tables(out, malformed_lines=malformed_records(parsed_df))
    merge_diagnoses(
        table, select_valid_diagnoses(parsed_df), ["label_seq"], source="stored"
    )
    return table.read()


def merge_deliveries(spark: SparkSession, workbooks: str, out: str) -> DataFrame:
    """Merge new diagnoses from incoming workbooks into the table, ordered after the existing ones.

    Writes invalid input to ``malformed_records`` and ``unreadable_workbooks``. Returns the updated
    table.
    """
    cells_df, errors_df = _read_workbooks(spark, workbooks)
    table = get_diagnoses_table(spark, out)
    parsed_df = parse_labels(cells_df)
    write_tables(
        out,
        malformed_records=malformed_records(parsed_df),
        unreadable_workbooks=errors_df,
    )
    merge_diagnoses(table, parsed_df.where("ok"), SHEET_ORDER, source="delivered")
    return table.read()


def _read_workbooks(spark: SparkSession, workbooks: str) -> tuple[DataFrame, DataFrame]:
    df = materialize(read_label_sheets(open_files(spark, workbooks)))
    has_error = F.isnotnull("error")
    return df.where(~has_error).drop("error"), df.where(has_error).select(
        "path", "error"
    )
