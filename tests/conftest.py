import os

import pytest

from partpulse.session import build_session


def data_dir(sf: str) -> str:
    """A table folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(app="partpulse-tests", master="local[8]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        ck = str(tmp_path_factory.mktemp("checkpoints"))
        s.sparkContext.setCheckpointDir(ck)
    yield s
    s.stop()
