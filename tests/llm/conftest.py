from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(medium_data) -> list[dict]:
    return pq.read_table(Path(medium_data, "documents.parquet")).to_pylist()


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins to exercise the join strategies used at scale."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
