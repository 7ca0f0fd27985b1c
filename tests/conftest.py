from __future__ import annotations

import inspect
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from tests.support.awkward import write_edge_case_tables
from tests.support.one_by_one import OneByOne
from tests.support.plans import recorded_writes
from tests.support.shop import create_base_tables
from tillfeed.folders import Folder
from tillfeed.schemas import Table
from tillfeed.scratch import materialize
from tillfeed.session import build_session
from tillfeed.sinks.star import LISTED_SUFFIX


class Run(NamedTuple):
    result: DataFrame
    out_dir: Path


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="tables to check the jobs on: a folder in TEST_DATA_DIR, or awkward-SEED",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables", None) or ["sf0.01", "awkward-7"]
        metafunc.parametrize("data_dir", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # A zone with daylight saving shows up any step that passes through zoned time.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    # Two attempts per task, so that a test can lose the first.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Each of the folders of input tables that whole jobs are checked on."""
    kind, _, seed = request.param.partition("-")
    if kind != "awkward":
        return str(Path(os.environ["TEST_DATA_DIR"], request.param))
    folder = tmp_path_factory.mktemp(kind)
    write_edge_case_tables(folder, int(seed))
    return str(folder)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def plans(data_dir) -> list[str]:
    """The plans of all that ``runs`` writes on awkward tables, where nothing may be broadcast."""
    return []


@pytest.fixture(scope="session")
def runs(
    request, spark, data_dir, plans, tmp_path_factory
) -> dict[Callable, Future[Run]]:
    """Run every job that a selected test wants, several at a time, as each mostly waits."""
    root = tmp_path_factory.mktemp("lakes")

    def start(job: Callable) -> Run:
        out_dir = root / job.__name__
        offered = {"out_dir": out_dir, "batch_id": 1}
        wanted = inspect.signature(job).parameters
        options = {name: value for name, value in offered.items() if name in wanted}
        return Run(materialize(job(spark, data_dir, **options)), out_dir)

    tests = (test for test in request.session.items if "run" in test.fixturenames)
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    is_awkward = Path(data_dir).name.startswith("awkward")
    recording = recorded_writes(spark, plans) if is_awkward else nullcontext()
    with recording, ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(start, job) for job in jobs}


@pytest.fixture
def run(runs, job) -> Run:
    """The finished run of the test's ``job`` parameter on ``data_dir``."""
    return runs[job].result()


@pytest.fixture(scope="session")
def one_by_one(data_dir) -> OneByOne:
    return OneByOne(data_dir)


@pytest.fixture
def shop(tmp_path) -> Path:
    return create_base_tables(tmp_path / "shop")


@pytest.fixture
def set_conf(spark):
    """Change session settings for one test."""
    before = {}

    def change(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            before.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield change
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def crash_before(monkeypatch):
    """Expect a run to break off just as it would publish a batch of a table."""

    @contextmanager
    def crash(table: Table):
        move = Folder.move_to

        def failing_move(draft: Folder, target: Folder) -> None:
            folder, batch = target.qualified().split("/")[-2:]
            if folder == table.folder and not batch.endswith(LISTED_SUFFIX):
                raise OSError("simulated crash")
            move(draft, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Folder, "move_to", failing_move)
            yield

    return crash
