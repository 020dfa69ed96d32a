"""Shared corpus folder fixture for the corpus operator tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(exports) -> Path:
    return exports / "sf0.01"
