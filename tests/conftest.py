import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale (``sf0.01``, ``odd``, ...)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    from barflow.session import build_session

    session = build_session("local[4]", app_name="barflow-tests", shuffle_partitions=4)
    yield session
    session.stop()
