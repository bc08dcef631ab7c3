import os

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
