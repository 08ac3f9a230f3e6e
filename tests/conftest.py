import os

import pytest

from gapstar.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="gapstar-tests")


@pytest.fixture(scope="session")
def sf():
    """Folder of the small-scale tables used by the comparison tests."""
    return os.path.join(os.environ["TEST_DATA_DIR"], os.environ.get("GAPSTAR_TEST_SCALE", "sf0.01"))
