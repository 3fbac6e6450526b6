from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_sample(sample) -> str:
    """Return the path to a corpus with enough labels to evaluate a classifier."""
    return str(Path(sample).with_name("sf0.1"))
