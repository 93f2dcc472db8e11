import os

import pytest


@pytest.fixture(scope="session")
def smallest_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
