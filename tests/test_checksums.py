"""Test that same-size file corruption is detected, blocks reads and is repaired. Data is synthetic."""

import random
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import pairwise
from operator import xor
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse import cli, file_bytes
from reelhouse.sinks.publication import PublishedFolder
from reelhouse.sinks.releases import ReleaseError, Releases
from reelhouse.sinks.storage import Storage
from reelhouse.sinks.table import Table
from reelhouse.sources import files
from tests.test_sinks import read_files_recursively


@pytest.fixture(params=["whole", "in pieces"])
def any_size(request, monkeypatch) -> None:
    if request.param == "in pieces":
        monkeypatch.setattr(files, "PIECE_BYTES", 32)
        monkeypatch.setattr(files, "OWN_PIECE_BYTES", 16)


def corrupt_file(path: Path, old: bytes, new: bytes) -> None:
    assert len(old) == len(new) and old in path.read_bytes()
    path.write_bytes(path.read_bytes().replace(old, new, 1))


@settings(deadline=None)
@given(st.binary(max_size=300), st.lists(st.integers(0, 300)))
def test_partial_checksums_combine_to_standard_crc32(data, split_offsets):
    ranges = pairwise(
        [0, *sorted(min(offset, len(data)) for offset in split_offsets), len(data)]
    )
    partial_crcs = (
        file_bytes.compute_partial_crc32(data[start:end], len(data) - end)
        for start, end in ranges
    )
    assert reduce(xor, partial_crcs) == zlib.crc32(data)


def test_checksums_match_crc32_and_are_null_for_missing_or_truncated_files(
    spark, tmp_path, any_size
):
    contents = {
        tmp_path / str(n): random.Random(n).randbytes(n)
        for n in (0, 1, 16, 17, 99, 50, 5)
    }
    for path, content in contents.items():
        path.write_bytes(content)
    files_df = files.list_files(spark, str(tmp_path))
    (tmp_path / "5").unlink()
    (tmp_path / "50").write_bytes(b"shrunk")
    expected = {
        f"file:{path}": zlib.crc32(content) for path, content in contents.items()
    }
    expected |= {f"file:{tmp_path}/{name}": None for name in ("5", "50")}
    assert dict(files.compute_checksums(files_df).collect()) == expected


def test_missing_staged_file_is_detected_despite_stale_file_of_same_size(
    spark, tmp_path
):
    folder = PublishedFolder(spark, str(tmp_path))
    folder.publish(spark.range(10, 20, 1, 1))
    folder.prepare(spark.range(20, 30, 1, 1))
    next(tmp_path.glob("_publications/drafts-*/*/*")).unlink()
    with pytest.raises(Exception, match="is lost"):
        folder.finish()
    assert folder.is_unfinished()


def test_corrupted_publication_fails_verification_and_reads(spark, tmp_path, any_size):
    folder = PublishedFolder(spark, str(tmp_path))
    folder.publish(spark.range(100, 140, 1, 2))
    cli.main(["verify-publication", "--target", str(tmp_path)])
    corrupt_file(tmp_path / "staged-part-000001.csv", b"139", b"931")
    assert folder.damaged_files().isEmpty()
    assert folder.damaged_files(verify=True).first().path.endswith("000001.csv")
    with pytest.raises(SystemExit, match=": 1$"):
        cli.main(["verify-publication", "--target", str(tmp_path)])
    with pytest.raises(Exception, match="has changed"):
        folder.read().count()


def test_verified_rollback_rejects_corrupted_release(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    for start in (10, 20):
        releases.publish(spark.range(start, start + 5, 1, 1))
    corrupt_file(tmp_path / "release-000001/staged-part-000000.csv", b"12", b"21")
    with pytest.raises(ReleaseError, match="is damaged"):
        releases.roll_back(verify=True)
    assert releases.in_force().number == 2


def test_only_one_concurrent_writer_claims_a_path(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    for name in map(str, range(10)):
        with ThreadPoolExecutor(8) as pool:
            claim_results = list(
                pool.map(storage.claim, [f"{tmp_path}/{name}"] * 8, "01234567")
            )
        assert sum(claim_results) == 1 and (tmp_path / name).read_text() == str(
            claim_results.index(True)
        )
    assert len(read_files_recursively(tmp_path)) == 10


def test_claim_is_exclusive_on_non_local_filesystem(spark, tmp_path, configure):
    configure("fs.viewfs.mounttable.claims.link./out", tmp_path.as_uri())
    path = "viewfs://claims/out/new/name"
    assert [Storage(spark, path).claim(path, text) for text in "ab"] == [True, False]
    assert (tmp_path / "new/name").read_text() == "a" and not list(
        tmp_path.rglob("*draft*")
    )
