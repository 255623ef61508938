"""Shared fixtures: the Spark session and the datasets that queries are tested against.

``TEST_DATA_DIR`` is the directory containing the sample tables. ``TEST_TABLES`` optionally lists the datasets
to use: subdirectories such as ``sf0.1``, and the synthetic ``awkward`` (edge cases) and ``empty`` datasets.
"""

import os
from pathlib import Path

import pytest

from cloakfeed.session import build_session
from cloakfeed.sources.tables import SCHEMAS
from tests.support import awkward
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The edge-case tables span this zone's spring DST gap, which must not affect any result.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("cloakfeed tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("awkward"), awkward.make_all_tables())


@pytest.fixture(scope="session")
def sample_tables() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLES", "awkward,sf0.01").split(",")
)
def tables(request, spark, tmp_path_factory) -> Tables:
    if request.param == "empty":
        return Tables.write(
            tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
        )
    if request.param == "awkward":
        return request.getfixturevalue("awkward_tables")
    return Tables(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(autouse=True)
def no_setting_left_by_earlier_tests(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").conf.unset(
            "spark.sql.variant.allowDuplicateKeys"
        )
