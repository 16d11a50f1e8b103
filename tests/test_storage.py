"""Tests for storage access and delivery to an unreliable object store, simulated with a local folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs

from feedwright import DeliveryError, SpecError, deliver_rows, session, storage
from feedwright.formats import bundle
from feedwright.operators import publishing
from feedwright.operators.publishing import publish_archive, publish_folder
from tests import plain
from tests.plain import RUN_TIME


@pytest.fixture
def bucket(tmp_path, monkeypatch):
    """Return a function that mounts a fake ``s3a://bucket`` without rename support.

    The first ``failures`` upload attempts for each file leave corrupt data behind and raise ``OSError``.
    """
    folder = tmp_path / "bucket"
    attempt_log = tmp_path / "attempts"

    def mount(failures):
        class FakeS3FileSystem:
            get_file_info = staticmethod(
                lambda path: fs.LocalFileSystem().get_file_info(path)
            )
            open_input_file = staticmethod(
                lambda path: fs.LocalFileSystem().open_input_file(path)
            )
            copy_file = staticmethod(
                lambda source, destination: fs.LocalFileSystem().copy_file(
                    source, destination
                )
            )
            delete_dir = staticmethod(
                lambda path: fs.LocalFileSystem().delete_dir(path)
            )

            def open_output_stream(self, path, compression):
                Path(path).parent.mkdir(parents=True, exist_ok=True)
                with attempt_log.open("a") as log_file:
                    log_file.write(f"{Path(path).name}\n")
                if (
                    attempt_log.read_text().split("\n").count(Path(path).name)
                    <= failures
                ):
                    Path(path).write_bytes(b"garbage")
                    raise OSError("service unavailable")
                return fs.LocalFileSystem().open_output_stream(path, compression)

        monkeypatch.setitem(
            storage._connections, "s3://bucket/", (FakeS3FileSystem(), str(folder))
        )
        monkeypatch.setattr(storage, "RETRY_PAUSES", (0, 0))
        return folder

    return mount


def test_failed_uploads_are_retried(spark, bucket):
    folder = bucket(failures=2)
    deliver_rows(spark.range(3), "ids", "s3a://bucket/outbox/", RUN_TIME)
    assert (
        plain.delivered(folder) == {"ids": b"id\n0\n1\n2\n"}
        and len(plain.read_files(folder / "outbox")) == 4
    )


def test_publish_folder_leaves_no_files_on_outage_and_recovers_on_rerun(
    spark, bucket, tmp_path
):
    deliver_rows(spark.range(3), "ids", tmp_path / "work", RUN_TIME)
    folder = bucket(failures=99)
    with pytest.raises(DeliveryError, match="service unavailable"):
        publish_folder(spark, tmp_path / "work", "s3a://bucket/outbox")
    assert not list((folder / "outbox").iterdir())
    bucket(failures=0)
    for status in ("delivered", "kept"):
        assert (
            publish_folder(spark, tmp_path / "work", "s3a://bucket/outbox")
            .first()
            .status
            == status
        )
        assert plain.read_files(folder / "outbox") == plain.read_files(
            tmp_path / "work"
        )


def make_archive_df(spark, bundle_count):
    """Return synthetic bundle files as a name-to-content dict and a single-partition DataFrame.

    Bundles are interleaved so that their files are not adjacent. Each file's content is its own name.
    """
    bases = [f"s{index}{bundle.BASE_INFIX}2310090557" for index in range(bundle_count)]
    names = [
        bundle.file_name(base, kind)
        for kind in reversed(bundle.FILE_KINDS)
        for base in bases
    ]
    files = {name: name.encode() for name in names}
    return files, spark.createDataFrame(
        list(files.items()), "file_name string, content binary"
    ).coalesce(1)


def test_single_partition_archive_is_staged_in_bounded_work_folders(
    spark, tmp_path, monkeypatch
):
    original_copy_one = publishing._copy_one
    log_path = tmp_path / "work folders"

    def log_and_copy(source, destination, drafts):
        with log_path.open("a") as log_file:
            log_file.write(f"{source.folder}\n")
        return original_copy_one(source, destination, drafts)

    monkeypatch.setattr(publishing, "_copy_one", log_and_copy)
    monkeypatch.setattr(publishing, "BUNDLES_PER_WORK_FOLDER", 3, raising=False)
    files, archive_df = make_archive_df(spark, 100)
    assert [
        row.status for row in publish_archive(archive_df, tmp_path / "outbox").collect()
    ] == ["delivered"] * 100
    assert plain.read_files(tmp_path / "outbox") == files
    work_folders = log_path.read_text().splitlines()
    assert max(map(work_folders.count, work_folders)) <= 3 and not any(
        map(storage.is_folder, work_folders)
    )


def test_publish_archive_leaves_no_files_on_outage_and_recovers_on_rerun(spark, bucket):
    (files, archive_df), folder = make_archive_df(spark, 2), bucket(failures=99)
    with pytest.raises(DeliveryError, match="2 not delivered"):
        publish_archive(archive_df, "s3a://bucket/outbox")
    assert not list((folder / "outbox").iterdir())
    bucket(failures=0)
    publish_archive(archive_df, "s3a://bucket/outbox")
    assert plain.read_files(folder / "outbox") == files


def raise_os_error():
    yield b"new"
    raise OSError("lost")


def test_source_failure_during_upload_leaves_no_partial_object(bucket, tmp_path):
    folder = bucket(failures=0)
    with pytest.raises(OSError, match="lost"):
        storage.write("s3a://bucket/outbox/file", raise_os_error(), str(tmp_path))
    assert not list((folder / "outbox").iterdir())


def test_temp_file_over_copy_size_limit_is_streamed(bucket, tmp_path, monkeypatch):
    folder = bucket(failures=0)
    monkeypatch.setitem(storage._MAX_COPY_BYTES, "s3", 3)
    storage.write_text("s3a://bucket/outbox/file", "four", str(tmp_path))
    assert [
        (path.name, path.read_text()) for path in (folder / "outbox").iterdir()
    ] == [("file", "four")]


def test_interrupted_write_preserves_existing_file(tmp_path):
    storage.write_text(str(tmp_path / "out" / "file"), "old")
    with pytest.raises(OSError), storage.ScratchFolder(
        str(tmp_path), "drafts"
    ) as scratch_dir:
        storage.write(str(tmp_path / "out" / "file"), raise_os_error(), scratch_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert plain.read_files(tmp_path / "out") == {"file": b"old"}


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_special_characters_in_paths_are_treated_literally(tmp_path, prefix):
    storage.write_text(f"{prefix}{tmp_path}/a%2F b/c#d?.gz", "text")
    assert (tmp_path / "a%2F b" / "c#d?.gz").read_text() == "text"
    [entry] = storage.list_folder(f"{prefix}{tmp_path}/a%2F b/")
    assert (entry.name, storage.read_text(entry.location)) == ("c#d?.gz", "text")


@pytest.mark.parametrize("relative", ["", "..", "a/../../b", "/etc", "a//b", "a\nb"])
def test_join_rejects_path_traversal_and_invalid_paths(relative):
    with pytest.raises(SpecError):
        storage.join("root", relative)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(SpecError, match="spark.checkpoint.dir"):
        session.shared_folder(fake_spark)
