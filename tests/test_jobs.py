"""The model jobs as a user runs them, with few trees."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from starforge.plans import  tuning


@pytest.fixture
def tables(data_root, tmp_path):
    """A copy of the small tables that a test may change, though the folder
    they come from may be read-only."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for table in Path(data_root, "sf0.001").iterdir():
        shutil.copyfile(table, folder / table.name)
    return folder.as_posix()


def test_tuning_jobs(spark, tables):
    quick = tuning.SELECTION_SETTINGS.with_(max_iter=1, max_depth=1)
    assert tuning.grid_search_tuning(spark, tables, {"max_depth": [1, 2]}, 2, quick).count() == 2
    assert tuning.forward_feature_selection(spark, tables, quick, max_features=1).count() == 1
