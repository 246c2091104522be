import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables; TEST_DATA_DIR names the parent folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from smogwatch.session import local_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=8, app="smogwatch-tests", scratch=scratch)
    session.conf.set("spark.sql.shuffle.partitions", "8")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    from smogwatch.session import shared_dir

    return shared_dir(spark, "test")
