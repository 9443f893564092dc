"""Text files as a lines table, however Spark cuts them, and typed datasets read from it."""

import os
import random
import re

import pytest
from tallyspark.sources.lines import read_data_files, read_lines


def write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def lines_of(data):
    lines = re.split("\r\n|\r|\n", data.decode())
    return lines[:-1] if lines[-1] == "" else lines


@pytest.mark.parametrize("range_bytes", [None, 7, 64, 1000])
def test_any_cut_gives_the_same_lines(spark, tmp_path, range_bytes):
    rng = random.Random(11)
    ends = [b"\n", b"\r\n", b"\r"]
    pieces = ["", " ", "a,b", ' "q" ', "Größe", "\t", " ", "\x0b", "long " * 9]
    files = {
        (root, dataset, f"part-{i}"): b"".join(rng.choice(pieces).encode() + (end or rng.choice(ends)) for _ in range(rng.randint(0, 60)))
        for root in ("left", "right") for dataset in ("one", "x y+z%20ü") for i, end in enumerate([*ends, None])
    }
    files["left", "one", "part-open"] = b"no end\r\n\r\nlast"
    files["left", "one", "part-ends"] = b"\r\n" * 40 + b"\r" * 9 + b"\n" * 9
    for (root, dataset, name), data in files.items():
        write(tmp_path / root / dataset, name, data)
    write(tmp_path / "left" / "one", "Part-5", b"stray")
    got = read_data_files(spark, str(tmp_path / "left"), str(tmp_path / "right"), range_bytes)
    if range_bytes == 7:
        assert got.rdd.getNumPartitions() > 100
    want = [(*key, i, line) for key, data in files.items() for i, line in enumerate(lines_of(data), 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_missing_roots_are_errors_and_empty_ones_are_not(spark, tmp_path):
    write(tmp_path / "one", "notes.txt", b"stray")
    assert read_lines(spark, str(tmp_path), "left", "part-*").collect() == []
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "nowhere"), "left")
