"""Running this package's Python functions on the executors."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import starforge

_shipped: set[str] = set()


def ship_package() -> None:
    """Send this package to the executors of the active session, once.

    Tasks import it by name, and it need not be installed where they run.
    """
    context = SparkSession.active().sparkContext
    if context.applicationId not in _shipped:
        source = Path(starforge.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{source.name}", "zip", source.parent, source.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def arrow_function(result: str):
    """Decorator for a function of Arrow arrays used as a column."""
    ship_package()
    return F.arrow_udf(result)
