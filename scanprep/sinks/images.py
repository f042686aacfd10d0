"""Image writers that run on executors. Each file is written atomically, so tasks are safe to retry."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from scanprep import storage
from scanprep.formats import pictures
from scanprep.pixels import as_rgb, md5_hex
from scanprep.session import as_active, materialize, qualify_path
from scanprep.sources.files import map_files
from scanprep.sources.images import map_images


class ImageFolder(DataSource):
    """The ``image_folder`` data source, which writes one image file per row.

    Requires the columns ``image_name``, ``height``, ``width`` and either ``rgb`` or ``grey``. Write in ``append``
    mode, optionally setting ``image_format``. Existing files are overwritten only if they have the same name. If a
    job fails, its completed images are kept so that the next run can resume.
    """

    @classmethod
    def name(cls) -> str:
        return "image_folder"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        columns = [
            "image_name",
            "rgb" if "rgb" in schema.names else "grey",
            "height",
            "width",
        ]
        if overwrite or not set(columns) <= set(schema.names):
            raise ValueError(
                f"An image folder is never emptied; append rows with {', '.join(columns)} to it."
            )
        return _ImageWriter(
            self.options["path"],
            pictures.choose_format(self.options.get("image_format")),
            columns,
        )


class _ImageWriter(DataSourceArrowWriter):
    """Writer whose tasks publish their own files, so commit and abort costs do not depend on the image count."""

    def __init__(self, folder: str, image_format: str, columns: list[str]):
        self._folder = folder
        self._image_format = image_format
        self._columns = columns
        self._workspace = storage.StagingFolder(folder)

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        for batch in batches:
            for row in zip(*batch.select(self._columns).columns):
                name, *image_fields = (value.as_py() for value in row)
                content = pictures.encode(as_rgb(*image_fields), self._image_format)
                storage.write_file(
                    storage.join(self._folder, name), content, self._workspace
                )
        return WriterCommitMessage()

    def commit(self, messages: list) -> None:
        self._workspace.close()

    def abort(self, messages: list) -> None:
        self._workspace.close()


def save_images(
    images: DataFrame, folder: str, image_format: str | None = None
) -> None:
    """Eagerly write decoded images to an ``ImageFolder``."""
    writer = images.write.format(ImageFolder.name()).option(
        "image_format", pictures.choose_format(image_format)
    )
    with as_active(images.sparkSession):
        images.sparkSession.dataSource.register(ImageFolder)
        writer.mode("append").save(qualify_path(images.sparkSession, folder))


def write_images(
    images: DataFrame,
    folder: str,
    image_format: str | None = None,
    name_col: str = "image_name",
) -> DataFrame:
    """Eagerly encode each image and write it to ``folder``, using ``name_col`` as the file name.

    Returns the input rows without pixel data, adding ``output_path`` and ``rgb_md5``, the digest of the
    RGB bytes before encoding.
    """
    folder, image_format = qualify_path(
        images.sparkSession, folder
    ), pictures.choose_format(image_format)
    with closing(storage.StagingFolder(folder)) as staging_folder:

        def write_image(rgb: np.ndarray, name: str) -> Iterator[tuple]:
            output_path = storage.join(folder, name)
            storage.write_file(
                output_path, pictures.encode(rgb, image_format), staging_folder
            )
            yield output_path, md5_hex(rgb.tobytes())

        return materialize(
            map_images(
                images, write_image, "output_path string, rgb_md5 string", [name_col]
            )
        )


def copy_files(files: DataFrame, folder: str, target_col: str = "target") -> DataFrame:
    """Eagerly copy each file with a non-null target to that path under ``folder`` and add an ``md5`` column.

    The write is skipped if the target already has identical content.
    """
    folder = qualify_path(files.sparkSession, folder)
    with closing(storage.StagingFolder(folder)) as staging_folder:

        def copy_file(stream: BinaryIO, target: str) -> Iterator[tuple]:
            content = stream.read()
            output_path = storage.join(folder, target)
            if not (
                storage.is_file(output_path)
                and storage.read_file(output_path) == content
            ):
                storage.write_file(output_path, content, staging_folder)
            yield (md5_hex(content),)

        return materialize(
            map_files(
                files,
                copy_file,
                "md5 string",
                [target_col],
                only=F.isnotnull(target_col),
            )
        )
