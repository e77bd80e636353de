"""Test reading and writing named files, and the shared checkpoint directory."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, unix_seconds, when

from foldcensus import checkpoints, tasks
from foldcensus.filesystem import Folder
from foldcensus.plans.work_lists import write_manifest
from foldcensus.sinks.named_files import write_files, write_lines
from foldcensus.sources.folders import read_folders
from tests.support import read_folder_contents, write_folder


def test_reads_all_matching_files_and_skips_subfolders(spark, tmp_path):
    contents = {
        "_u.pdb": "é",
        ".dot.pdb": "x",
        "zero.pdb": "",
        "a b+c%20é:[1].pdb": "a\r\n",
    }
    write_folder(
        tmp_path / "ør vika", contents | {"binary.pdb": b"\xff", "other.cif": "x"}
    )
    write_folder(tmp_path / "ør vika/nested.pdb", {"inner.pdb": "x"})
    os.utime(tmp_path / "ør vika/zero.pdb", (0, 1_700_000_000))
    files = read_folders(spark, str(tmp_path), ".pdb")
    assert dict(files.select("file_name", "content").collect()) == contents | {
        "binary.pdb": None
    }
    min_modified_at = files.groupBy("organism").agg(F.min(unix_seconds("modified_at")))
    assert min_modified_at.collect() == [("ør vika", 1_700_000_000)]


def test_manifest_lists_structure_files(spark, tmp_path):
    contents = {
        "a.pdb": "é",
        "a.v2.pdb": "",
        "_b.pdb": b"\xff",
        ".c.pdb": "x",
        "d.PDB": "x",
    }
    files = read_folders(spark, {"human": write_folder(tmp_path / "in", contents)})
    assert sorted(write_manifest(files, str(tmp_path)).drop("organism").collect()) == [
        ("_b.pdb", "_b", None, 1, 3),
        ("a.pdb", "a", 2, 2, 3),
        ("a.v2.pdb", "a", 0, 2, 3),
    ]


def test_unsafe_names_round_trip_without_path_traversal(spark, tmp_path):
    rows = [
        ("..", "../../x", "1"),
        ("", "/etc/y", "2"),
        ("a/b", "..", "3"),
        ("c", "n\0.gz", "4"),
    ]
    files = spark.createDataFrame(
        rows, "organism STRING, file_name STRING, content STRING"
    )
    write_files(files, f"{tmp_path}/deep/root")
    written_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert [path.parent.parent for path in written_paths] == [
        tmp_path / "deep/root"
    ] * len(rows)
    reloaded = read_folders(spark, f"{tmp_path}/deep/root").select(files.columns)
    assert sorted(reloaded.collect()) == sorted(rows)


def test_writes_file_spanning_multiple_batches(spark, as_if_large, tmp_path):
    lines = spark.range(300).select(
        lit("human").alias("organism"),
        when(col("id") < 290, "long").otherwise("short").alias("file_name"),
        concat(col("id").cast("string"), lit("é\n")).alias("content"),
        (-col("id")).alias("order"),
    )
    write_lines(lines, str(tmp_path), "head\n", "order")
    assert read_folder_contents(tmp_path / "human") == {
        name: "head\n" + "".join(f"{number}é\n" for number in reversed(numbers))
        for name, numbers in {"long": range(290), "short": range(290, 300)}.items()
    }


def test_failed_write_preserves_original_and_leaves_no_temp_file(tmp_path):
    folder = Folder(write_folder(tmp_path, {"a.parsed": "old"}))
    with pytest.raises(InterruptedError), folder.replacing("a.parsed") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert read_folder_contents(tmp_path) == {"a.parsed": "old"}


def test_folder_supports_unmounted_object_store():
    folder = Folder("mock:///bucket/ør vika%20")
    assert not folder.is_mounted and not folder.exists()
    for content in (b"old", b"new"):
        folder.write("_a.parsed", content)
    assert (list(folder.files()), folder.read_text("_a.parsed")) == (
        ["_a.parsed"],
        "new",
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_rejects_path_not_shared_with_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tasks, "is_single_machine", lambda _: False)
    tasks.require_shared_storage(spark, str(tmp_path))
    # Each process has its own working directory, which simulates node-local storage.
    monkeypatch.chdir(tmp_path)
    with pytest.raises(FileNotFoundError, match="not mounted"):
        tasks.require_shared_storage(spark, "/proc/self/cwd")
    assert not any(tmp_path.iterdir())


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (checkpoints.work_folder(spark, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())
