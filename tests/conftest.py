"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with NULLs and repeats).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from matchframe.session import build_session, use_checkpoint_dir_if_unset


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001 etc.")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "matchframe-tests", shuffle_partitions=4)
    use_checkpoint_dir_if_unset(s, tempfile.mkdtemp(prefix="mf-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def data_dir(request):
    return os.path.join(data_root(), request.param)
