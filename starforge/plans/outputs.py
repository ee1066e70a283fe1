"""Where the named jobs write their outputs.

Outputs live below the session's work folder (the shared checkpoint folder
of the cluster), in a sub-folder per package version and input tables
folder.  A batch job writes each run to a new folder and deletes nothing.  A
stream keeps its folder and resumes from its checkpoint, but a new version
never resumes a stream whose plan changed.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from starforge import __version__
from starforge.session import work_path


def input_key(tables_dir: str) -> str:
    return hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    return work_path(spark, "outputs", f"v{__version__}", input_key(tables_dir), *parts)


def new_output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """An unused folder for one run of a batch job; later runs sort last."""
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return output_path(spark, tables_dir, *parts, run)
