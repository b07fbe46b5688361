"""Files that tasks write themselves."""

from __future__ import annotations

import pytest

from hydrospark.llm import storage
from tests.faults import Stopped


def test_an_attempt_that_stops_leaves_no_file_and_a_repeated_one_leaves_one(tmp_path):
    with pytest.raises(Stopped), storage.create_file(f"file:{tmp_path}", "part") as out:
        out.write(b"half")
        raise Stopped
    assert not (tmp_path / "part").exists()

    for _ in range(2):
        with storage.create_file(f"file:{tmp_path}", "part") as out:
            out.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
