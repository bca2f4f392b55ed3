import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickloom.sources.tables import SCHEMAS, literal_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONF,
    get_sample_data_path,
    session_settings,
    start_session,
    write_source,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def table(spark):
    """Build a small DataFrame from rows and a schema, or the name of an input table."""
    return lambda rows, schema: literal_table(spark, rows, SCHEMAS.get(schema, schema))


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def no_broadcast(spark):
    """Treat every table as too large to broadcast, which takes the paths that run on a cluster."""
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def many_partitions(spark):
    """Keep small shuffles in several partitions, where adaptive execution would merge them into one."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def outcome(request, spark, sample, tmp_path_factory):
    """Run a module's ``SLOW_JOBS`` side by side on the sample tables; ``outcome(job)`` is its rows and its folder."""
    root = tmp_path_factory.mktemp("outputs")

    def run(job):
        folder = root / job.__name__
        output = [str(folder)] if "output" in inspect.signature(job).parameters else []
        return job(spark, sample, *output).collect(), folder

    with ThreadPoolExecutor() as pool:
        runs = {job: pool.submit(run, job) for job in request.module.SLOW_JOBS}
    return lambda job: runs[job].result()
