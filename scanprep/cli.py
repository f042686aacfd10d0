"""Command-line interface. Each function in ``JOBS`` becomes a subcommand with arguments from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from scanprep.plans import (
    catalog,
    classification,
    dataset,
    evaluation,
    exports,
    extraction,
    image_folder,
    image_index,
    image_tree,
    imports,
    labels,
    training,
    vision,
)
from scanprep.queries.by_name import query
from scanprep.session import build_session
from scanprep.sinks.tables import publish
from scanprep.streaming import jobs as streams

JOBS = (
    catalog.list_archive,
    catalog.summarize_bucket,
    catalog.catalog_archive,
    catalog.refresh_archive,
    catalog.update_catalog,
    catalog.export_headers,
    catalog.export_typed_headers,
    catalog.tabulate_headers,
    catalog.profile_frames,
    extraction.extract_bucket,
    extraction.extract_manifest,
    extraction.extract_manifests,
    extraction.export_oct_slices,
    extraction.image_inventory,
    image_index.reconcile_images,
    image_index.repair_images,
    extraction.merge_audit_log,
    extraction.plan_backlog,
    imports.import_csv,
    labels.import_workbooks,
    labels.store_master_sheet,
    labels.merge_deliveries,
    dataset.prepare_dataset,
    dataset.split_by_patient,
    dataset.leakage_report,
    dataset.split_table,
    dataset.split_counts,
    dataset.balance_report,
    dataset.distribution_report,
    dataset.organize_release,
    image_tree.archive_to_image_tree,
    image_folder.index_images,
    image_folder.sample_sheet,
    image_folder.plan_batches,
    exports.export_augmented_tree,
    exports.export_transformed_trees,
    training.train_classifier,
    training.finetune_head,
    vision.finetune_vision_model,
    evaluation.evaluate_predictions,
    evaluation.predict_patients,
    evaluation.evaluate_image_tree,
    evaluation.evaluate_network,
    classification.classify_archive,
    streams.stream_catalog,
    streams.stream_images,
    streams.stream_summary,
    streams.stream_labels,
    streams.stream_progress,
    streams.stream_confusion,
    query,
)

_VALUE_TYPES = {"int": int, "float": float, "str": str}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, show_rows, save_path = (options.pop(name) for name in ("job", "show", "save"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scanprep").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_path:
        result_df = publish(result_df, save_path)
    if show_rows:
        result_df.show(show_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scanprep", description="Prepare and evaluate eye-scan datasets on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="also store the whole result as Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a job's required parameters as positional arguments and optional ones as flags with the same defaults."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        annotation = parameter.annotation.split(" | ")[0]
        if annotation == "bool":
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif annotation.startswith("Sequence["):
            kwargs = {
                "type": _VALUE_TYPES[annotation[len("Sequence[") : -1]],
                "nargs": "*",
            }
        elif annotation in _VALUE_TYPES:
            kwargs = {"type": _VALUE_TYPES[annotation]}
        else:
            continue
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **kwargs)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
