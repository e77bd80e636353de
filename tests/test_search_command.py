"""Tests for running a user-supplied search program across the cluster."""

import os
import time
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import col

from foldcensus.cli import main
from foldcensus.plans import search, search_journal, summarize, work_lists
from foldcensus.plans.annotate import annotate_folder
from foldcensus.plans.search_command import (
    EXIT_NOT_STARTED,
    EXIT_TIMED_OUT,
    SearchCommand,
)
from foldcensus.sources.folders import read_folders
from tests.support import (
    make_files_df,
    read_folder_contents,
    make_hit_file,
    write_folder,
)

HITS = make_hit_file((80, "1.10.8.10"))

# Fake search program that logs each call. The structure file's content selects its behavior.
PROGRAM = """
basename "$2" >> "$3"
case "$(cat "$1")" in
    fail) echo partial > "$2_search.tsv"; echo "no memory" >&2; exit 3 ;;
    hang) sleep 60 ;;
    silent) ;;
    crash) if mkdir "$3.crashed"; then kill -9 $PPID; fi ;;
    *) cp "$1" "$2_search.tsv" ;;
esac
"""


@pytest.fixture
def command(tmp_path):
    argv = ["sh", "-c", PROGRAM, "search", "{input}", "{output}", f"{tmp_path}/calls"]
    return SearchCommand(argv, time_limit=2)


def calls(tmp_path):
    return Counter((tmp_path / "calls").read_text().splitlines())


def collect_statuses(outcomes_df):
    return {
        row.structure_id: (row.status, row.exit_code) for row in outcomes_df.collect()
    }


def test_failures_are_isolated_per_structure(spark, command, tmp_path):
    contents = {
        "good id.pdb": HITS,
        "empty.pdb": make_hit_file(),
        "bad.pdb": make_hit_file(("n/a", "a")),
        "twin.pdb": HITS,
        "twin.v2.pdb": HITS,
    } | {f"{mode}.pdb": mode for mode in ("fail", "hang", "silent")}
    stale_outputs = {"silent_search.tsv": HITS, "fail_search.tsv": HITS}
    folders = write_folder(tmp_path / "in", contents), write_folder(
        tmp_path / "out", stale_outputs
    )
    outcomes_df = search.search_folder(spark, "human", *folders, command)
    assert collect_statuses(outcomes_df) == {
        "good id": ("ok", 0),
        "empty": ("empty", 0),
        "bad": ("malformed", 0),
        "twin": ("duplicate_id", None),
        "fail": ("search_failed", 3),
        "hang": ("search_failed", EXIT_TIMED_OUT),
        "silent": ("missing", 0),
    }
    assert outcomes_df.filter(col("exit_code") == 3).first().error == "no memory\n"
    assert calls(tmp_path) == Counter(
        ["good id", "empty", "bad", "fail", "hang", "silent"]
    )
    assert read_folder_contents(tmp_path / "out", "good*") == {
        "good id_search.tsv": HITS,
        "good id.parsed": "#good id Results. mean plddt: 80.0\ncath_id,count\n1.10.8.10,1\n",
    }
    assert len(read_folder_contents(tmp_path / "out", "*.parsed")) == 1
    assert not any((tmp_path / "out/_scratch").iterdir())


def test_restart_searches_only_new_or_changed_structures(spark, command, tmp_path):
    def run_search(contents, **options):
        files_df = make_files_df(spark, contents)
        return collect_statuses(
            search.search_and_annotate(files_df, command, f"{tmp_path}/out", **options)
        )

    run_search({"same.pdb": HITS, "changed.pdb": HITS, "fail.pdb": "fail"})
    updated_contents = {
        "same.pdb": HITS,
        "changed.pdb": "silent",
        "fail.pdb": "fail",
        "new.pdb": HITS,
    }
    assert run_search(updated_contents) == {
        "same": ("ok", 0),
        "changed": ("missing", 0),
        "fail": ("search_failed", 3),
        "new": ("ok", 0),
    }
    assert calls(tmp_path) == {"same": 1, "changed": 2, "fail": 1, "new": 1}
    run_search(updated_contents, retry_failed=True)
    assert calls(tmp_path) == {"same": 1, "changed": 2, "fail": 2, "new": 1}


def test_task_retry_skips_completed_searches(spark, command, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "task_count", lambda _: 1)
    contents = {f"P{i}.pdb": "crash" if i == 10 else HITS for i in range(20)}
    files_df = make_files_df(spark, contents)
    options = {"flush_seconds": 0, "structures_per_task": 20}
    outcomes_df = search.search_and_annotate(
        files_df, command, f"{tmp_path}/out", **options
    )
    assert Counter(collect_statuses(outcomes_df).values()) == {
        ("ok", 0): 19,
        ("missing", 0): 1,
    }
    assert calls(tmp_path) == {f"P{i}": 2 if i == 10 else 1 for i in range(20)}


def test_processing_restart_work_lists_completes_run(
    spark, command, tmp_path, monkeypatch
):
    input_dir = write_folder(
        tmp_path / "in", {"searched.pdb": HITS, "waiting.pdb": HITS}
    )
    output_dir = write_folder(tmp_path / "out", {"searched_search.tsv": HITS})

    def plan_actions():
        file_dfs = (
            read_folders(spark, {"human": folder})
            for folder in (input_dir, output_dir, output_dir)
        )
        actions_df = work_lists.plan_restart(*file_dfs, f"{tmp_path}/plan")
        return dict(actions_df.drop("organism").collect())

    assert plan_actions() == {"searched": "parse", "waiting": "search"}
    to_parse_df = spark.read.parquet(f"{tmp_path}/plan/to_parse.parquet")
    annotate_folder(spark, "human", input_dir, output_dir, to_parse_df)
    monkeypatch.setattr("foldcensus.cli.build_session", lambda: spark)
    work_list_arg = f"--work-list={tmp_path}/plan/to_search.parquet"
    main(["search", work_list_arg, "human", input_dir, output_dir, "--", *command.argv])
    assert plan_actions() == {"searched": "done", "waiting": "done"}
    assert calls(tmp_path) == {"waiting": 1}
    status_df = spark.read.parquet(f"{output_dir}/status.parquet")
    assert collect_statuses(status_df) == {
        "searched": ("ok", None),
        "waiting": ("ok", 0),
    }


def test_retry_queue_is_built_from_journal(spark, command, tmp_path):
    files_df = make_files_df(spark, {"good.pdb": HITS, "fail.pdb": "fail"})
    output_dir = str(tmp_path)
    retry_queue_df = None
    for n_failures in (1, 2):
        search.search_and_annotate(
            files_df, command, output_dir, work_list=retry_queue_df
        )
        attempts_df = search_journal.read_attempt_log(spark, output_dir)
        retry_queue_df = work_lists.queue_retries(files_df, attempts_df, output_dir)
        assert retry_queue_df.drop("last_attempt_id").collect() == [
            ("human", "fail", n_failures, 3)
        ]
    assert calls(tmp_path) == {"good": 1, "fail": 2}


@pytest.mark.parametrize(
    "rerun", ["fail", "silent", make_hit_file(), make_hit_file(("n/a", "a"))]
)
def test_downstream_jobs_ignore_stale_outputs_after_rerun(
    spark, command, tmp_path, rerun
):
    output_dir = f"{tmp_path}/out"

    def run_and_count_valid(content):
        input_dir = write_folder(tmp_path / "in", {"A.pdb": content})
        search.search_folder(spark, "human", input_dir, output_dir, command)
        annotated_df = annotate_folder(spark, "human", input_dir, output_dir).filter(
            "status = 'ok'"
        )
        collated_df = summarize.collate_folders(
            spark, {"human": output_dir}, f"{tmp_path}/csv"
        )
        _, statistics_df = summarize.summarize_folders(
            spark, {"human": output_dir}, f"{tmp_path}/csv"
        )
        return (
            annotated_df.count(),
            collated_df.count(),
            statistics_df.first().n_structures,
        )

    write_folder(tmp_path / "in", {"B.pdb": HITS})
    assert run_and_count_valid(HITS) == (2, 2, 2)
    assert run_and_count_valid(rerun) == (1, 1, 1)
    assert (tmp_path / "out/A.parsed").exists()
    if rerun == "fail":
        assert run_and_count_valid(HITS) == (2, 2, 2)


@pytest.mark.parametrize("argv", [["cat"], ["cp", "{input}", "{output}_search.tsv"]])
def test_file_name_too_long_fails_only_affected_structure(spark, tmp_path, argv):
    input_dir = write_folder(tmp_path / "in", {"A.pdb": HITS, "L" * 248 + ".pdb": HITS})
    outcomes_df = search.search_folder(
        spark, "human", input_dir, str(tmp_path), SearchCommand(argv, 9)
    )
    assert (
        outcomes_df.filter("error LIKE '%too long%'").first().structure_id == "L" * 248
    )
    assert list(read_folder_contents(tmp_path, "*.parsed")) == ["A.parsed"]


@pytest.mark.parametrize("source", ["{input}", "-"])
def test_search_preserves_input_bytes_and_captures_all_output(spark, tmp_path, source):
    latin1_bytes = b"REMARK \xe9\r\n"
    program = 'cat "$1" > "$2_copy.pdb"; touch "$3/junk"; echo gave up; exit 2'
    command = SearchCommand(
        ["sh", "-c", program, "search", source, "{output}", "{scratch}"], 9
    )
    input_dir = write_folder(tmp_path / "in", {"A.pdb": latin1_bytes})
    output_dir = tmp_path / "out"
    outcome = search.search_folder(
        spark, "human", input_dir, str(output_dir), command
    ).first()
    assert (outcome.exit_code, outcome.error) == (2, "gave up\n")
    assert (
        search_journal.read_attempt_log(spark, str(output_dir)).first().stdout
        == "gave up\n"
    )
    output_files = {
        path.name: path.read_bytes() for path in output_dir.iterdir() if path.is_file()
    }
    assert output_files == {"A_copy.pdb": latin1_bytes}


def test_restart_of_completed_run_reads_no_structures_or_task_journals(
    spark, command, tmp_path
):
    input_dir = write_folder(tmp_path / "in", {f"P{i}.pdb": HITS for i in range(20)})
    output_dir = f"{tmp_path}/out"
    run_search = partial(
        search.search_folder,
        spark,
        "human",
        input_dir,
        output_dir,
        command,
        flush_seconds=0,
    )
    initial_statuses = collect_statuses(run_search())
    task_journals = list(tmp_path.glob("out/journal/runs/**/*.parquet"))
    assert len(task_journals) == 20
    for path in [*task_journals, *tmp_path.glob("in/*")]:
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert collect_statuses(run_search()) == initial_statuses
    assert len(search_journal.Journal(spark, output_dir).entries().inputFiles()) == 1

    work_list_df = spark.createDataFrame(
        [("human", "P0")], "organism STRING, structure_id STRING"
    )
    assert collect_statuses(
        annotate_folder(spark, "human", input_dir, output_dir, work_list_df)
    )["P1"] == ("ok", 0)


def test_content_is_shuffled_once_for_table_input_and_never_for_folder_input(
    spark, as_if_large, command, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        search, "for_each_partition", lambda df, _: df.explain("formatted")
    )

    def read_exchange_nodes():
        return [
            node
            for node in capsys.readouterr().out.split("\n\n")
            if ") Exchange" in node
        ]

    search.search_and_annotate(
        make_files_df(spark, {"A.pdb": HITS}), command, f"{tmp_path}/table"
    )
    assert (
        sum("source#" in node or "content#" in node for node in read_exchange_nodes())
        == 1
    )
    input_dir = write_folder(tmp_path / "in", {"A.pdb": HITS})
    search.search_folder(spark, "human", input_dir, f"{tmp_path}/folder", command)
    exchange_nodes = read_exchange_nodes()
    assert exchange_nodes and not any("content#" in node for node in exchange_nodes)


def test_manifest_replaces_directory_listing(spark, command, tmp_path):
    input_dir = write_folder(tmp_path / "in", {"A.pdb": HITS, "unlisted.pdb": HITS})
    manifest_df = make_files_df(spark, {"A.pdb": None, "gone.pdb": None})
    outcomes_df = search.search_folder(
        spark, "human", input_dir, f"{tmp_path}/out", command, manifest_df
    )
    assert collect_statuses(outcomes_df) == {
        "A": ("ok", 0),
        "gone": ("search_failed", EXIT_NOT_STARTED),
    }


def test_timeout_kills_child_processes(tmp_path):
    start_time = time.monotonic()
    outcome = SearchCommand(["sh", "-c", "sleep 60 & sleep 60"], 0.2).run(
        "P1", b"", str(tmp_path)
    )
    assert outcome.exit_code == EXIT_TIMED_OUT
    assert time.monotonic() - start_time < 10


def test_search_waits_for_process_exit_without_sleeping(tmp_path, monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(time, "sleep", sleep_calls.append)
    slow_exit_command = SearchCommand(["sh", "-c", "cat; exec >&- 2>&-; sleep 0.1"], 9)
    assert slow_exit_command.run("P1", b"hits", str(tmp_path)).files == [
        ("_search.tsv", b"hits")
    ]
    assert not sleep_calls


@pytest.mark.parametrize("reports_exits", [True, False])
def test_search_does_not_deadlock_on_pipes(tmp_path, monkeypatch, reports_exits):
    if not reports_exits:
        monkeypatch.delattr(os, "pidfd_open")
    large_input = "0123456789" * 100_000

    def run_program(program, time_limit=30):
        command = SearchCommand(["sh", "-c", program], time_limit).located()
        return command.run("P1", large_input.encode(), str(tmp_path))[:3]

    assert run_program("tee /dev/stderr; exit 3") == (3, large_input, large_input)
    assert run_program("echo $0; exit 4") == (4, "sh\n", "")
    assert run_program("kill -9 $$") == (-9, "", "")
    timeout_outcome = EXIT_TIMED_OUT, "begun\n", "\nstopped after 1 seconds"
    assert run_program("echo begun; sleep 60", 1) == timeout_outcome
    assert run_program("echo begun; exec <&- >&- 2>&-; sleep 60", 1) == timeout_outcome


def test_missing_executable_returns_not_started(tmp_path):
    outcome = SearchCommand([f"{tmp_path}/absent"], 1).run("P1", b"", str(tmp_path))
    assert (outcome.exit_code, outcome.files) == (EXIT_NOT_STARTED, ())
