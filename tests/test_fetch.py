"""Tests for fetching archives, using local files in place of remote URLs."""

import hashlib
from random import Random

import pytest

from tests.support import MONDAY
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import make_zip
from tests.support.town import make_catalog_entry
from transitloom.operators.catalog import catalog_resources
from transitloom.sources.archive_folder import (
    CHUNK_BYTES,
    ArchiveFolder,
    discover_feeds,
    restore_archives,
)
from transitloom.sources.archives import Archives, archive_members
from transitloom.sources.fetch import UrlOpener, DownloadError, fetch_archives
from transitloom.sources.tables import CATALOG_ENTRIES_SCHEMA

LOCAL_FILES = UrlOpener(schemes=("file",))


def list_files(folder) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def test_fetch_uses_fallback_url_records_failures_and_skips_existing_archives(
    spark, tmp_path
):
    source_path = tmp_path / "served.zip"
    valid_url = source_path.as_uri()
    missing_url = (tmp_path / "absent.zip").as_uri()
    content = b"x" * (2 * CHUNK_BYTES + 1)
    source_path.write_bytes(content)
    entries = [
        make_catalog_entry(
            0,
            {"id": 1, "url": missing_url, "original_url": valid_url},
            {"id": 2, "url": missing_url},
            slug="a",
        ),
        make_catalog_entry(
            1,
            {"id": 2, "url": valid_url},
            {"id": 3, "url": "http://[", "original_url": missing_url},
            slug="b",
        ),
    ]
    resources_df = catalog_resources(
        spark.createDataFrame(entries, CATALOG_ENTRIES_SCHEMA)
    )
    folder = ArchiveFolder(spark, tmp_path / "run é")
    digest = hashlib.sha256(content).hexdigest()

    first_fetch_df = fetch_archives(resources_df, folder, LOCAL_FILES)
    assert collect_sorted_tuples(first_fetch_df.drop("error")) == [
        (1, "a", "1/gtfs.zip", True, len(content), digest),
        (2, "a", "2/gtfs.zip", True, len(content), digest),
        (3, "b", None, False, None, None),
    ]
    assert "absent.zip" in first_fetch_df.filter("NOT downloaded").first().error
    assert list_files(tmp_path / "run é") == ["1/gtfs.zip", "2/gtfs.zip"]

    source_path.write_bytes(b"")
    assert collect_sorted_tuples(
        fetch_archives(resources_df, folder, LOCAL_FILES)
    ) == collect_sorted_tuples(first_fetch_df)
    assert collect_sorted_tuples(
        fetch_archives(resources_df, folder, LOCAL_FILES, refetch=True), "n_bytes"
    ) == [(0,), (0,), (None,)]


def test_url_opener_rejects_file_urls_by_default(tmp_path):
    (tmp_path / "private").write_text("not for the catalog")
    with pytest.raises(DownloadError, match="not an allowed address"):
        list(UrlOpener().download((tmp_path / "private").as_uri()))


def test_interrupted_download_keeps_existing_archive_and_leaves_no_partial_files(
    spark, tmp_path
):
    def simulate_interrupted_download():
        yield b"half"
        raise DownloadError("connection lost")

    folder = ArchiveFolder(spark, tmp_path)
    folder.store("kept", [b"whole"])
    for feed_id in ("kept", "new"):
        with pytest.raises(DownloadError):
            folder.store(feed_id, simulate_interrupted_download())
    assert list_files(tmp_path) == ["kept/gtfs.zip"]
    assert (tmp_path / "kept/gtfs.zip").read_bytes() == b"whole"


def test_discover_feeds_includes_empty_archives_and_ignores_misplaced_files(
    spark, tmp_path
):
    for path in (
        "007/gtfs.zip",
        "by hand/gtfs.zip",
        "8/other.zip",
        "9/deeper/gtfs.zip",
        "gtfs.zip",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    feeds_df = discover_feeds(spark, ArchiveFolder(spark, tmp_path), MONDAY)
    assert collect_sorted_tuples(feeds_df, "dataset_id") == [("007",), ("by hand",)]
    assert discover_feeds(
        spark, ArchiveFolder(spark, tmp_path / "absent"), MONDAY
    ).isEmpty()


def test_archive_members_handles_large_archives_and_special_folder_names(
    spark, tmp_path
):
    large_zip = make_zip(
        {"noise.bin": Random(0).randbytes(2 * CHUNK_BYTES), "stops.txt": "stop_id"}
    )
    # The last two archives are intentionally corrupt.
    contents = {
        "100%": large_zip,
        ".a%20b": make_zip({"stops.txt": "x"}),
        "cut": large_zip[:-99],
        "gap": large_zip[99:],
    }
    for name, content in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "gtfs.zip").write_bytes(content)
    folder = ArchiveFolder(spark, tmp_path)
    members_df = archive_members(
        Archives(discover_feeds(spark, folder, MONDAY), folder)
    )
    assert collect_sorted_tuples(members_df, "dataset_id", "n_bytes") == [
        (".a%20b", 1),
        ("100%", 2 * CHUNK_BYTES),
        ("100%", 7),
        ("cut", None),
        ("gap", None),
    ]


def test_feed_ids_cannot_cause_path_traversal(spark, tmp_path):
    feed_ids = ["..", "../outside", "100%25", "a/b"]
    folder = ArchiveFolder(spark, tmp_path / "run")
    restore_archives(
        spark.createDataFrame(
            [(feed_id, b"x") for feed_id in feed_ids],
            "dataset_id string, content binary",
        ),
        folder,
    )
    assert all(path.startswith("run/") for path in list_files(tmp_path))
    assert [
        feed_id
        for (feed_id,) in collect_sorted_tuples(
            discover_feeds(spark, folder, MONDAY), "dataset_id"
        )
    ] == feed_ids


def test_fetch_computes_size_and_checksum_without_rereading_archive(spark, tmp_path):
    class WriteOnlyFolder(ArchiveFolder):
        def open(self, path):
            raise PermissionError(path)

    source_path = tmp_path / "served.zip"
    content = b"x" * (CHUNK_BYTES + 1)
    source_path.write_bytes(content)
    entries_df = spark.createDataFrame(
        [make_catalog_entry(0, {"id": 1, "url": source_path.as_uri()})],
        CATALOG_ENTRIES_SCHEMA,
    )
    result_df = fetch_archives(
        catalog_resources(entries_df),
        WriteOnlyFolder(spark, tmp_path / "run"),
        LOCAL_FILES,
    )
    assert collect_sorted_tuples(result_df, "n_bytes", "sha256") == [
        (len(content), hashlib.sha256(content).hexdigest())
    ]
    assert (tmp_path / "run" / "1" / "gtfs.zip").read_bytes() == content
