import pytest

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("fleetlens-tests", master="local[4]", shuffle_partitions=8, driver_memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
