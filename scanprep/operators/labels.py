"""Parse diagnosis records from the label sheet and assign a label to each scan.

A *diagnoses* DataFrame has ``label_seq`` (the sheet order), ``patient_id``, ``label`` and
``subdiscipline``. Patient ids are matched as exact strings; null and empty ids never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanprep.functions.text import strip
from scanprep.operators.joins import join_skewed
from scanprep.operators.ordering import first_per_key, number_rows
from scanprep.operators.profiling import distinct_values
from scanprep.sinks.keyed import KeyedTable
from scanprep.sources.tables import create_small_table

# Terminology tag removed from disease names; others, such as "(finding)", are kept.
DISORDER_TAG = "(disorder)"
DIAGNOSIS_COLUMNS = ["label_seq", "patient_id", "label", "subdiscipline"]

_DISEASE_TERM = r"""(?x)
    \A [^,]*+, [^,]*+, [^,]*+,  # three fields
    [^|]*+ \|                   # up to the first bar after them
    ([^|]*)                     # the term, which ends at the next bar or at the last comma
    (?: \| [^,]*+ )? ,
"""


def parse_labels(lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Parse comma-separated records, adding ``ok``, ``patient_id``, ``label`` and ``subdiscipline``.

    A record looks like ``7,P13,['local name', '71001 |Disease, mild (disorder)|'],joints``. Its quoting is
    unreliable, so it is split on commas: the patient id is the second field, the subdiscipline is the last,
    and the label follows the first pipe from the fourth field on. For a record without that pipe, ``ok``
    is false and the other three columns are null.
    """
    # A generator evaluates the regex once per record; a plain expression would be inlined into every later filter.
    term = F.explode_outer(F.regexp_extract_all(raw_col, F.lit(_DISEASE_TERM), 1))
    is_valid = F.isnotnull("_term")
    fields = {
        "ok": is_valid,
        "patient_id": F.when(
            is_valid, F.substring_index(F.substring_index(raw_col, ",", 2), ",", -1)
        ),
        "label": strip(F.replace("_term", F.lit(DISORDER_TAG))),
        "subdiscipline": F.when(is_valid, F.substring_index(raw_col, ",", -1)),
    }
    return lines.withColumn("_term", term).withColumns(fields).drop("_term")


def select_valid_diagnoses(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records from ``parse_labels``."""
    return parsed.where("ok").select(DIAGNOSIS_COLUMNS)


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the records that failed to parse, with their raw text and any source metadata."""
    return parsed.where(~F.col("ok")).drop("ok", "patient_id", "label", "subdiscipline")


def filter_valid_patient_ids(df: DataFrame, id_col: str = "patient_id") -> DataFrame:
    """Keep the rows whose patient id is neither null nor empty."""
    return df.where(F.col(id_col) != "")


def join_labels(
    catalog: DataFrame, diagnoses: DataFrame, on: str = "patient_id"
) -> DataFrame:
    """Join each catalog row to every diagnosis of its patient."""
    return join_skewed(
        filter_valid_patient_ids(catalog, on),
        filter_valid_patient_ids(diagnoses, on),
        on,
    )


def first_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return each patient's earliest diagnosis, with their total record count as ``n_diagnoses``."""
    details = F.struct(*(name for name in diagnoses.columns if name != "patient_id"))
    per_patient = filter_valid_patient_ids(diagnoses).groupBy("patient_id")
    earliest = per_patient.agg(
        F.min_by(details, "label_seq").alias("first"), F.count("*").alias("n_diagnoses")
    )
    return earliest.select("patient_id", "first.*", "n_diagnoses")


def first_label_per_file(catalog: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return one catalog row per file, with the earliest diagnosis of any patient it is listed under.

    Diagnoses are deduplicated to one per patient first, which avoids a many-to-many join. Ties between a
    patient's rows for one file are broken by the lowest ``row_id`` or, without ids, the lowest column values.
    """
    tie_break = ["row_id"] if "row_id" in catalog.columns else catalog.columns
    matches = join_labels(catalog, first_diagnoses(diagnoses).drop("n_diagnoses"))
    return first_per_key(matches, ["filename"], ["label_seq", *tie_break])


def multi_label_groups(
    df: DataFrame,
    key: str = "patient_id",
    label_col: str = "label",
    order_col: str = "label_seq",
) -> DataFrame:
    """Return the keys with multiple records, with ``n_records`` and their ordered ``labels``, including duplicates.

    All labels of a key are collected into one array, so they must fit in a single row.
    """
    records = F.sort_array(F.collect_list(F.struct(order_col, label_col)))
    groups = df.groupBy(key).agg(
        F.count("*").alias("n_records"), records[label_col].alias("labels")
    )
    return groups.where(F.col("n_records") > 1)


def label_frequencies(diagnoses: DataFrame) -> DataFrame:
    """Count records and distinct patients per label, with a 1-based ``position`` by descending record count."""
    counts = diagnoses.groupBy("label").agg(
        F.count("*").alias("n_records"),
        F.count_distinct(F.nullif(F.col("patient_id"), F.lit(""))).alias("n_patients"),
    )
    ranked = number_rows(counts, [F.desc("n_records"), "label"], "position", start=1)
    return ranked.withColumn("position", F.col("position").cast("int"))


def class_index(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Map each class name to a 0-based ``class_index`` in code-point order."""
    numbered = number_rows(distinct_values(df, label_col), [label_col], "class_index")
    return numbered.withColumn("class_index", F.col("class_index").cast("int"))


def add_display_label(
    df: DataFrame, mapping: DataFrame | Mapping[str, str], label_col: str = "label"
) -> DataFrame:
    """Add ``display_label``: the label's short name, falling back to the label itself. No rows are merged.

    A DataFrame ``mapping`` has the unique labels in its first column and the short names in its second.
    """
    if not isinstance(mapping, DataFrame):
        mapping = create_small_table(
            df.sparkSession, mapping.items(), "label string, short_label string"
        )
    joined = join_skewed(
        df, mapping.toDF(label_col, "display_label"), label_col, "left"
    )
    return joined.select(
        *df.columns, F.coalesce("display_label", label_col).alias("display_label")
    )


def merge_diagnoses(
    table: KeyedTable, records: DataFrame, order_by: Sequence[str], source: str
) -> None:
    """Insert the (patient, label) pairs missing from ``table``, positioned after each patient's existing ones.

    Existing rows are never updated, so a patient's first diagnosis stays first and the merge is idempotent.
    """
    keys = ["patient_id", "label"]
    existing = table.read()
    incoming = first_per_key(
        filter_valid_patient_ids(records).select(*keys, "subdiscipline", *order_by),
        keys,
        order_by,
    )
    max_positions = existing.groupBy("patient_id").agg(
        F.max("position").alias("n_known")
    )
    inserts = incoming.join(existing, keys, "left_anti").join(
        max_positions, "patient_id", "left"
    )
    # After deduplication a patient has at most one row per disease, which bounds the window partition size.
    row_num = F.row_number().over(Window.partitionBy("patient_id").orderBy(*order_by))
    table.upsert(
        inserts.withColumns(
            {
                "source": F.lit(source),
                "position": F.coalesce("n_known", F.lit(0)) + row_num,
            }
        )
    )
