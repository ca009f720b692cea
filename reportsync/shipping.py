"""Distribute this package to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from reportsync.jvm import qualified, write_bytes
from reportsync.scratch import get_scratch_root

_PACKAGE_DIR = Path(__file__).parent

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to all current and future executors, once per application.

    Skipped if the package was submitted as an archive, since the executors already have it.
    """
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = qualified(
            spark,
            f"{get_scratch_root(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip",
        )
        write_bytes(spark, zip_path, buffer.getvalue())
        context.addPyFile(zip_path)
        _shipped_app_ids.add(context.applicationId)
