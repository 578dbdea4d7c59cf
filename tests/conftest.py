from __future__ import annotations

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from botsieve.session import build_session, session_settings
from tests.support import LOW_HOT_KEY_THRESHOLD_CONF, get_physical_plan


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["no hot keys", "hot keys"])
def either_layout(spark, request):
    """Run a test twice: with default settings, and with a low hot-key threshold that triggers skew handling."""
    with session_settings(
        spark, LOW_HOT_KEY_THRESHOLD_CONF if request.param == "hot keys" else {}
    ):
        yield


@pytest.fixture
def hot_keys(spark):
    with session_settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        yield


@pytest.fixture
def scans(spark, monkeypatch) -> list[str]:
    """Capture the Parquet scan lines from the physical plan of every DataFrame that a test writes or collects."""
    scan_lines = []

    def spy_on(cls: type, action: str) -> None:
        original_method = getattr(cls, action)

        def capture_scans(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            scan_lines.extend(re.findall("FileScan parquet .*", get_physical_plan(df)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, capture_scans)

    spy_on(DataFrameWriter, "parquet")
    for action in ("collect", "toArrow"):
        spy_on(type(spark.range(0)), action)
    return scan_lines
