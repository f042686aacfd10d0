"""End-to-end job tests on real directories, covering outputs and rerun behavior."""

import os
from collections import Counter

import pytest
from pyspark import TaskContext

from scanprep import cli, schemas, storage
from scanprep.operators import extraction as steps
from scanprep.plans import (
    audit_trail,
    catalog,
    dataset,
    extraction,
    image_folder,
    image_tree,
    labels,
)
from scanprep.plans.audit_trail import AuditTrail
from scanprep.queries.audit import audit_eligibility
from scanprep.sinks.tables import write_splits
from scanprep.sources import files
from scanprep.sources.files import from_packed_table
from scanprep.sources.images import read_image_folder
from scanprep.sources.tables import (
    load_table,
    read_splits,
    read_table,
    create_small_table,
)
from tests.support import awkward, builders
from tests.support import brute_force as brute
from tests.support.checks import (
    assert_same_rows,
    plan_of,
    read_folder,
    collect_rows,
    shuffled_columns,
    write_folder,
    snapshot_file_metadata,
    written_tables,
)

SUFFIX = "_middle_slice_rgb.png"


@pytest.fixture
def archive(tmp_path):
    return write_folder(tmp_path / "archive", awkward.archive())


@pytest.fixture
def workbooks(tmp_path):
    return write_folder(tmp_path / "workbooks", awkward.workbooks())


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_sorted_column(spark, table_path, column):
    return sorted(
        value
        for (value,) in collect_rows(read_table(spark, table_path, f"{column} string"))
    )


def count_listings(tables):
    return sum("is_folder" in table.columns for table in tables)


def test_catalog_job(spark, awkward_study, archive, out):
    expected = brute.catalog(awkward_study)
    assert_same_rows(
        catalog.catalog_archive(spark, archive, out).drop("error"), expected
    )
    csv_df = read_table(
        spark, f"{out}/catalog_csv", schemas.CATALOG, required=[], keep_empty=True
    )
    assert_same_rows(csv_df.drop("error"), expected)
    tables = {
        route: f"manifests/{route}" for route in ("op", "opt_image", "opt_other")
    } | {"error": "unreadable"}
    for route, table in tables.items():
        assert read_sorted_column(spark, f"{out}/{table}", "path") == [
            row[0] for row in expected if row[-1] == route
        ]
    report = collect_rows(
        read_table(spark, f"{out}/report", "field string, value string, n int")
    )
    assert {
        ("route", "error", 4),
        ("laterality", "R", 1),
        ("patients", None, 5),
    } <= set(report)


def test_catalog_limit_selects_first_files(spark, awkward_study, archive, out):
    limited_df = catalog.catalog_archive(spark, archive, out, limit=3)
    assert_same_rows(limited_df.drop("error"), brute.catalog(awkward_study)[:3])


def test_bucket_summary(spark, awkward_study, archive):
    assert_same_rows(
        catalog.summarize_bucket(spark, archive), brute.archive_summary(awkward_study)
    )


def test_catalog_upsert_is_idempotent(spark, archive, out):
    first, second = (
        catalog.update_catalog(spark, archive, out).collect() for _ in range(2)
    )
    assert {row.action for row in first} == {"inserted"} and {
        row.action for row in second
    } == {"unchanged"}
    assert_same_rows(
        [row[:5] for row in first], catalog.get_catalog_table(spark, out).read()
    )


def test_catalog_upsert_pushes_down_incoming_filenames(spark, archive, out):
    table = catalog.get_catalog_table(spark, out)
    table.upsert(
        create_small_table(
            spark, [("elsewhere.dcm", "1", "2", "OP", "L")], schemas.CATALOG_FIELDS
        )
    )
    with written_tables() as tables:
        merged = catalog.update_catalog(spark, archive, out)
    (lookup,) = (df for df in tables if any(out in path for path in df.inputFiles()))
    assert "PushedFilters: [In(filename" in plan_of(lookup)
    assert_same_rows(
        merged.where("action != 'inserted'").select("filename", "action"),
        [("elsewhere.dcm", "kept")],
    )
    assert_same_rows(merged.drop("action"), table.read())


def test_extraction_writes_only_saved_images_exactly_once(
    spark, awkward_study, archive, out, no_broadcast
):
    audit = extraction.extract_bucket(spark, archive, out, image_format="png")
    expected = brute.bucket_audit(awkward_study)
    assert_same_rows(
        audit.select("path", "status", "height", "width", "rgb_md5"), expected
    )
    written = {
        name: brute.md5(brute.decode_png(content))
        for name, content in read_folder(f"{out}/images").items()
    }
    assert written == {
        brute.base(path) + SUFFIX: md5
        for path, status, *_, md5 in expected
        if status == "saved"
    }
    assert read_sorted_column(spark, f"{out}/audit/saved", "status") == ["saved"] * len(
        written
    )
    assert len(read_sorted_column(spark, f"{out}/audit/not_saved", "path")) == len(
        expected
    ) - len(written)

    snapshot = snapshot_file_metadata(f"{out}/images")
    rerun_audit = extraction.extract_bucket(spark, archive, out, image_format="png")
    assert snapshot_file_metadata(f"{out}/images") == snapshot
    assert rerun_audit.where(
        "status = 'saved' OR status = 'already_exists' AND modality IS NOT NULL"
    ).isEmpty()
    rows_per_run = Counter(row.run for row in AuditTrail(spark, out).read().collect())
    assert rows_per_run == {1: len(expected), 2: len(expected)}


def test_extraction_recovers_from_worker_crash_during_write(
    spark, awkward_study, archive, tmp_path, out, monkeypatch
):
    upload, written = storage._upload, []

    def crash_on_first_attempt(store, path, content):
        written.append(path)
        task = TaskContext.get()
        if task and task.attemptNumber() == 0 and len(written) == 10:
            upload(store, path, content[:5])
            (tmp_path / "failed").touch()
            os._exit(1)
        upload(store, path, content)

    monkeypatch.setattr(storage, "_upload", crash_on_first_attempt)
    audit = extraction.extract_bucket(spark, archive, out, image_format="png")
    assert (tmp_path / "failed").exists()
    assert_same_rows(
        audit.select("path", "status", "height", "width", "rgb_md5"),
        brute.bucket_audit(awkward_study),
    )
    assert read_folder(f"{out}/images").keys() == {
        name + SUFFIX for name in brute.saved_keys(awkward_study)
    }


def test_resumed_extraction_preserves_existing_files(spark, archive, tmp_path, out):
    existing_files = {
        f"photo.dcm{SUFFIX}": b"damaged",
        "notes.txt": b"mine",
        f"{storage.PARTIAL_PREFIX}1": b"half",
    }
    write_folder(tmp_path / "out/images", existing_files)
    write_folder(tmp_path, {"allowed.csv": b"filename\nphoto.dcm\ntop.dcm\ntop.dcm\n"})
    audit = extraction.extract_bucket(
        spark, archive, out, f"{tmp_path}/allowed.csv", "png"
    )
    assert_same_rows(
        audit.select("path", "status"),
        [("photo.dcm", "already_exists"), ("top.dcm", "saved")],
    )
    assert existing_files.items() <= read_folder(f"{out}/images").items()
    inventory = extraction.image_inventory(spark, out, "png")
    assert_same_rows(inventory.drop("md5"), [("photo.dcm", "kept"), ("top.dcm", "new")])


def test_packed_archive_with_large_allowlist_and_unwritable_filename(
    spark, tmp_path, out, no_broadcast
):
    names = ["new.dcm", "done.dcm", "x" * 250 + ".dcm", "not allowed.dcm"]
    scans = create_small_table(
        spark,
        [(n, builders.make_dicom(builders.make_volume())) for n in names],
        "path string, content binary",
    )
    write_folder(tmp_path / "out", {f"done.dcm{SUFFIX}": b""})
    allowlist = create_small_table(spark, zip(names[:3]), "filename string")
    audit = steps.extract_images(
        from_packed_table(scans), out, "png", allowlist=allowlist
    )
    assert_same_rows(
        audit.select("path", "status"), zip(names, ["saved", "already_exists", "error"])
    )


def test_scan_deleted_after_listing_produces_error_row(spark, tmp_path, out):
    listing = files.scan_files(
        spark,
        write_folder(
            tmp_path / "in", {"a.dcm": builders.make_dicom(builders.make_volume())}
        ),
    )
    (tmp_path / "in/a.dcm").unlink()
    audit = steps.extract_images(listing, out, "png")
    assert collect_rows(audit.select("status", "error")) == [
        ("error", "cannot be opened: FileNotFoundError")
    ]


@pytest.mark.parametrize("moment", ["among the images", "before the audit"])
def test_resumed_extraction_matches_uninterrupted_run(
    spark, awkward_study, archive, out, monkeypatch, moment
):
    write_file, image_paths = storage.write_file, []

    def interrupt(*_):
        raise InterruptedError("made-up stop")

    def interrupt_after_five_images(location, *args):
        image_paths.extend([location] * location.endswith(SUFFIX))
        return interrupt() if len(image_paths) > 5 else write_file(location, *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        if moment == "among the images":
            patch.setattr(storage, "write_file", interrupt_after_five_images)
        else:
            patch.setattr(audit_trail, "write_audit", interrupt)
        extraction.extract_bucket(spark, archive, out, image_format="png")
    saved = [
        (path, md5)
        for path, status, *_, md5 in brute.bucket_audit(awkward_study)
        if status == "saved"
    ]
    n_written = len(read_folder(f"{out}/images"))
    assert n_written and (n_written < len(saved)) == (moment == "among the images")

    extraction.extract_bucket(spark, archive, out, image_format="png")
    audits = AuditTrail(spark, out).read()
    assert_same_rows(audits.where("status = 'saved'").select("path", "rgb_md5"), saved)
    assert (
        audits.where("status = 'stopped' AND rgb_md5 IS NULL").count()
        == len(saved) - n_written
    )
    inventory = extraction.image_inventory(spark, out, "png")
    assert_same_rows(inventory, [(brute.base(path), "new", md5) for path, md5 in saved])


def test_extraction_does_not_shuffle_pixel_data(
    spark, awkward_study, archive, out, monkeypatch
):
    monkeypatch.setattr(files, "SMALLEST_SPLIT_BYTES", 1)
    with written_tables() as tables:
        extraction.extract_bucket(spark, archive, f"{out}/a", image_format="png")
        extraction.export_oct_slices(
            spark, f"{awkward_study}/archive_objects.parquet", f"{out}/b", "png"
        )
    shuffled = set().union(*map(shuffled_columns, tables))
    assert "filename" in shuffled and not shuffled & {"grey", "rgb", "content"}
    assert not any(
        "grey" in plan and "Aggregate" in plan for plan in map(plan_of, tables)
    )


def test_manifest_extraction(spark, awkward_study, archive, tmp_path, out):
    manifest = (
        load_table(spark, awkward_study, "manifest_rows")
        .where("manifest = 'op'")
        .toPandas()
    )
    manifest.set_index("line_id").rename_axis(None).dropna().query(
        "filename != ''"
    ).to_csv(tmp_path / "op.csv")
    audit = extraction.extract_manifest(
        spark, f"{tmp_path}/op.csv", archive, out, indexed=True
    )
    expected = [
        (row[0], *row[2:])
        for row in brute.manifest_audit(awkward_study)
        if row[1] == "op" and row[2]
    ]
    assert_same_rows(
        audit.select(
            "line_id", "filename", "path", "status", "height", "width", "rgb_md5"
        ),
        expected,
    )

    snapshot = snapshot_file_metadata(f"{out}/images")
    rerun_audit = extraction.extract_manifest(
        spark, f"{tmp_path}/op.csv", archive, out, flat=True
    )
    assert snapshot_file_metadata(f"{out}/images") == snapshot
    skipped = rerun_audit.where("status = 'already_exists'").select("filename")
    assert_same_rows(
        skipped, [row[1:2] for row in expected if row[3] in ("saved", "already_exists")]
    )
    assert rerun_audit.count() == len(expected)


def test_multiple_manifests_are_extracted_in_one_job(spark, tmp_path, out):
    scans = {
        f"deep/{n}.dcm": builders.make_dicom(builders.make_volume(seed=n))
        for n in range(3)
    }
    manifests = {
        f"list {n}.csv": f",Filename\n0,{n % 3}.dcm\n1,{n % 3}.dcm\n2,gone.dcm\n".encode()
        for n in range(101)
    }
    folders = write_folder(tmp_path / "manifests", manifests), write_folder(
        tmp_path / "archive", scans
    )
    with written_tables() as tables:
        audit = extraction.extract_manifests(spark, *folders, out, image_format="png")
    statuses = ["saved", "already_exists", "error"]
    expected = [
        (f"list {n}", *line) for n in range(101) for line in enumerate(statuses)
    ]
    assert_same_rows(audit.select("manifest", "line_id", "status"), expected)
    assert read_folder(f"{out}/images").keys() == {
        f"list {n}/{n % 3}.dcm{SUFFIX}" for n in range(101)
    }
    assert read_sorted_column(
        spark, f"{out}/audit/saved/v000001/manifest=list 100", "filename"
    ) == ["1.dcm"]
    assert (
        count_listings(tables)
        == sum(plan_of(table).count("FileScan csv") for table in tables)
        == 1
    )
    assert not any("grey" in shuffled_columns(table) for table in tables)

    snapshot = snapshot_file_metadata(f"{out}/images")
    rerun_audit = extraction.extract_manifests(spark, *folders, out, image_format="png")
    assert (
        snapshot_file_metadata(f"{out}/images") == snapshot
        and rerun_audit.where("status = 'already_exists'").count() == 202
    )


def test_audit_eligibility_writes_tables_and_counts(spark, awkward_study, out):
    audit_rows = audit_eligibility(spark, awkward_study, out).collect()
    saved = [row for row in audit_rows if row.reason == "eligible"]
    all_rows = audit_rows
    tables = {"saved": saved, "not_saved": set(all_rows) - set(saved), "all": all_rows}
    for name, rows in tables.items():
        assert (
            read_sorted_column(spark, f"{out}/{name}", "audit_id")
            == sorted(str(row.audit_id) for row in rows)
            != []
        )
        assert read_sorted_column(spark, f"{out}/counts", name) == [str(len(rows))]


def test_audit_merge_is_order_independent_and_idempotent(
    spark, awkward_study, tmp_path
):
    full_log_path = f"{awkward_study}/audit_rows.parquet"
    log = spark.read.parquet(full_log_path)
    log.where("hour(logged_at) >= 1").write.parquet(f"{tmp_path}/late")
    log.where("hour(logged_at) <= 1").write.parquet(f"{tmp_path}/early")
    for batch in ("late", "early", "late"):
        with written_tables() as tables:
            merged = extraction.merge_audit_log(
                spark, f"{tmp_path}/{batch}", f"{tmp_path}/by batches"
            )
        assert all(
            f"/{batch}/" in path for table in tables for path in table.inputFiles()
        )
    assert_same_rows(
        merged, extraction.merge_audit_log(spark, full_log_path, f"{tmp_path}/at once")
    )
    assert (
        sum(row.n_visits for row in merged.collect())
        == log.dropna(subset=["filename"]).distinct().count()
    )


def test_backlog_is_readable_as_manifest(spark, awkward_study, out):
    tables = (
        f"{awkward_study}/{name}.parquet" for name in ("scan_catalog", "audit_rows")
    )
    backlog = extraction.plan_backlog(spark, *tables, out)
    assert_same_rows(
        extraction.read_manifest(spark, out, indexed=True).select("filename"),
        backlog.select("filename"),
    )


def test_workbook_import(spark, awkward_study, workbooks, out):
    assert_same_rows(
        labels.import_workbooks(spark, workbooks, out),
        brute.workbook_records(awkward_study),
    )
    assert read_sorted_column(spark, f"{out}/unreadable_workbooks", "path") == [
        "cut.xlsx"
    ]
    assert read_sorted_column(spark, f"{out}/malformed_records", "raw") == [
        " ",
        "stray header",
    ]
    assert read_table(spark, f"{out}/labels", schemas.DIAGNOSES).count() == 7


def test_later_delivery_preserves_existing_diagnoses(spark, workbooks, tmp_path, out):
    before = set(labels.merge_deliveries(spark, workbooks, out).collect())
    write_folder(
        tmp_path / "workbooks",
        {"0 sorts first.xlsx": builders.workbook([builders.record("7", "New")])},
    )
    after = set(labels.merge_deliveries(spark, workbooks, out).collect())
    assert after == before | {("7", "New", "eyes", "delivered", 3)}


def test_dataset_job_and_reports(spark, awkward_study, out):
    tables = (
        f"{awkward_study}/{name}.parquet" for name in ("scan_catalog", "label_lines")
    )
    df = dataset.prepare_dataset(
        spark, *tables, out, route="op", ratios=(0.5, 0.25, 0.25), min_samples=5
    )
    written = read_splits(spark, f"{out}/splits", keep_empty=True)
    assert_same_rows(written, df.select(written.columns))
    assert len(read_sorted_column(spark, f"{out}/malformed_lines", "label_seq")) == 4
    assert str(df.count()) in read_sorted_column(spark, f"{out}/report", "n_rows")

    counts = df.groupBy("label", "split_name").count()
    assert_same_rows(
        dataset.balance_report(spark, f"{out}/splits").select(
            "label", "split_name", "n"
        ),
        counts,
    )
    assert_same_rows(
        dataset.distribution_report(spark, f"{out}/splits", out).drop("class_rank"),
        counts,
    )
    ranked_counts = sorted(
        collect_rows(
            read_table(spark, f"{out}/class_counts", "class_rank int, train int")
        )
    )
    assert ranked_counts == list(
        enumerate(sorted((n for _, n in ranked_counts), reverse=True), 1)
    )


def test_dataset_job_accepts_upstream_csv_outputs(spark, archive, workbooks, out):
    catalog.catalog_archive(spark, archive, out)
    labels.import_workbooks(spark, workbooks, out)
    from_csv = dataset.prepare_dataset(
        spark, f"{out}/manifests/opt_image", f"{out}/labels", f"{out}/a"
    )
    assert from_csv.count() > 60
    assert_same_rows(
        from_csv,
        dataset.prepare_dataset(spark, f"{out}/catalog", f"{out}/records", f"{out}/b"),
    )


def test_split_table_accepts_arbitrary_csv(spark, tmp_path, out):
    lines = [",id,kind", *(f"{i},{i:03},{'a' if i < 60 else 'b'}" for i in range(100))]
    write_folder(tmp_path, {"table.csv": "\n".join(lines).encode()})
    dataset.split_table(spark, f"{tmp_path}/table.csv", "kind", "id", out)
    written = read_splits(
        spark, f"{out}/splits", "id string, kind string", label_col="kind"
    ).collect()
    assert sorted(row.id for row in written) == [f"{i:03}" for i in range(100)]
    assert Counter(row.split_name for row in written) == {
        "train": 69,
        "val": 15,
        "test": 16,
    }


def test_organize_release_resumes_partial_run(spark, awkward_study, tmp_path, out):
    images = write_folder(
        tmp_path / "images", brute.read_files_table(awkward_study, "slice_images")
    )
    write_splits(load_table(spark, awkward_study, "split_rows"), f"{tmp_path}/splits")
    placed = dataset.organize_release(
        spark, f"{tmp_path}/splits", images, out, "png"
    ).collect()
    assert_same_rows([row[:5] for row in placed], brute.placed_images(awkward_study))
    tree = read_folder(f"{out}/tree")
    assert {path: brute.md5(content) for path, content in tree.items()} == {
        r.target: r.md5 for r in placed if r.target
    }

    (tmp_path / "out/tree" / min(tree)).unlink()
    snapshot = snapshot_file_metadata(f"{out}/tree")
    dataset.organize_release(
        spark, f"{tmp_path}/splits", f"{awkward_study}/slice_images.parquet", out, "png"
    )
    dataset.organize_release(spark, f"{tmp_path}/splits", images, out, "png")
    assert (
        read_folder(f"{out}/tree") == tree
        and snapshot.items() <= snapshot_file_metadata(f"{out}/tree").items()
    )


def test_labels_exceeding_folder_name_limit_round_trip(
    spark, awkward_study, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(files, "SMALLEST_SPLIT_BYTES", 1)
    rows = [
        ("train", "1.dcm", label)
        for label in ("x" * 300, "x" * 299 + "y", "😀/" * 70, "short%~")
    ]
    write_splits(
        create_small_table(
            spark, rows, "split_name string, filename string, label string"
        ),
        f"{tmp_path}/splits",
    )
    with written_tables() as tables:
        dataset.organize_release(
            spark,
            f"{tmp_path}/splits",
            f"{awkward_study}/slice_images.parquet",
            out,
            "png",
        )
    assert not any("content" in shuffled_columns(table) for table in tables)
    loaded = read_image_folder(spark, f"{out}/tree", escaped=True)
    assert_same_rows(loaded.select("split_name", "label"), [row[::2] for row in rows])


def test_full_pipeline_resumes_after_interruption(
    spark, awkward_study, archive, workbooks, out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, written_tables() as tables, pytest.raises(
        InterruptedError
    ):
        patch.setattr(image_tree, "organize_release", interrupt)
        image_tree.archive_to_image_tree(spark, archive, workbooks, out)
    assert count_listings(tables) == len([archive, workbooks])
    snapshot = snapshot_file_metadata(out)
    summary = image_tree.archive_to_image_tree(spark, archive, workbooks, out)
    assert_same_rows(summary, brute.tree_summary(awkward_study))
    assert snapshot.items() <= snapshot_file_metadata(out).items()
    with pytest.raises(ValueError, match="another seed"):
        image_tree.archive_to_image_tree(spark, archive, workbooks, out, seed=1)

    index = image_folder.index_images(
        spark, f"{out}/dataset/tree", f"{out}/index", escaped=True
    )
    n_images = {label: n for label, *_, n, _ in brute.tree_summary(awkward_study) if n}
    assert (
        Counter(row.label for row in index.collect()) == n_images and "a/b" in n_images
    )
    sheet = image_folder.sample_sheet(
        spark, f"{out}/dataset/tree", per_class=2, class_range=(1, 1), escaped=True
    )
    assert_same_rows(
        sheet.select("label", "draw", "height", "width"),
        [("a/b", 0, 2, 3), ("a/b", 1, 2, 3)],
    )


def test_cli_runs_job(spark, archive, out, capsys):
    cli.main(["list-archive", archive, "--no-recursive", "--show", "99", "--save", out])
    stdout = capsys.readouterr().out
    assert "notes.txt" in stdout and "many/" not in stdout


def test_cli_runs_query_by_name(spark, awkward_study, capsys):
    cli.main(["query", "eyes_by_route", awkward_study])
    assert "opt_image" in capsys.readouterr().out
    with pytest.raises(ValueError, match="Choose from: accuracy_by_eye"):
        cli.main(["query", "load_table", awkward_study])


def test_cli_argument_types_match_job_signature():
    options = cli.build_parser().parse_args(
        "prepare-dataset a b c --ratios .8 .1 .1 --min-samples 5".split()
    )
    assert options.job is dataset.prepare_dataset
    assert (options.ratios, options.min_samples, options.seed) == (
        [0.8, 0.1, 0.1],
        5,
        42,
    )
