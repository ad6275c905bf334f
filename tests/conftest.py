import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(ROOT), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    from wardwise.session import build_session

    scratch = tempfile.mkdtemp(prefix="wardwise-test-")
    session = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=scratch)
    yield session
    session.stop()
