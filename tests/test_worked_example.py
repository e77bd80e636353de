"""End-to-end tests on a two-organism dataset on disk, with hand-computed expected outputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldcensus.cli import main
from foldcensus.plans import annotate, full_run, summarize
from foldcensus.sources.folders import list_folders, list_organisms, read_folders
from tests.support import read_folder_contents, make_hit_file, write_folder

HUMAN_HITS = {
    "P1_search.tsv": make_hit_file(
        (80.0, "3.40.50.300"), (90.0, "1.10.8.10"), (70.0, "3.40.50.300")
    ),
    "P2_search.tsv": make_hit_file((60.0, "UNASSIGNED")),
    "P3_search.tsv": make_hit_file((65.0, "1.10.8.10"), (75.0, "2.60.40.10")),
    "P4_search.tsv": make_hit_file(),
    "P6_search.tsv": make_hit_file((99.0, "1.10.8.10"), ("n/a", "1.10.8.10")),
}
HUMAN_REPORTS = {
    "P1.parsed": "#P1 Results. mean plddt: 80.0\ncath_id,count\n3.40.50.300,2\n1.10.8.10,1\n",
    "P2.parsed": "#P2 Results. mean plddt: 60.0\ncath_id,count\nUNASSIGNED,1\n",
    "P3.parsed": "#P3 Results. mean plddt: 70.0\ncath_id,count\n1.10.8.10,1\n2.60.40.10,1\n",
}
HUMAN_COLLATED = [
    "P1,80.0,1.10.8.10,1",
    "P1,80.0,3.40.50.300,2",
    "P2,60.0,UNASSIGNED,1",
    "P3,70.0,1.10.8.10,1",
    "P3,70.0,2.60.40.10,1",
]
SUMMARIES = {
    "human_cath_summary.csv": (
        "cath_id,count\r\nUNASSIGNED,1\r\n1.10.8.10,2\r\n2.60.40.10,1\r\n3.40.50.300,2\r\n"
    ),
    "ecoli_cath_summary.csv": "cath_id,count\r\nUNASSIGNED,0\r\n3.40.50.300,2\r\n",
    "yeast_cath_summary.csv": "cath_id,count\r\nUNASSIGNED,0\r\n",
    "plDDT_means.csv": (
        "organism,mean plddt,plddt std\r\necoli,90.0,0.0\r\nhuman,70.0,10.0\r\nyeast,0.0,0.0\r\n"
    ),
}

# Synthetic reports that are intentionally malformed.
DAMAGED_REPORTS = {
    "R1.parsed": "",
    "R2.parsed": "#R2 Results. mean plddt: 10.0\n",
    "R3.parsed": "#R3 Results. mean plddt: 0\ncath_id,count\n",
    "R4.parsed": "#R4 Results. mean plddt: 50.0\ncath_id,count\na,1\nb,2,x\nc,3\n",
    "_R5.parsed": "#R5 Results. mean plddt: 40.0\ncath_id,count\na,1\nb,x\nc,3\n",
    ".R6.parsed": "#R6 Results. mean plddt: abc\ncath_id,count\na,1\n",
    "R7.parsed": "\ncath_id,count\na,1\n",
    "R8.parsed": "#my id Results. mean plddt: 30.0\ncath_id,count\na,1\n\nc,3\n",
    "R9.parsed": b"#R9 Results. mean plddt: 99\ncath_id,count\n\xff,1\n",
}


@pytest.fixture
def folders(tmp_path):
    write_folder(
        tmp_path / "in/human", {f"P{number}.pdb": "END\n" for number in range(1, 7)}
    )
    write_folder(tmp_path / "in/ecoli", {"E1.pdb": "", "E2.pdb": "", "E2.v2.pdb": ""})
    write_folder(tmp_path / "in/yeast", {})
    write_folder(tmp_path / "hits/human", HUMAN_HITS)
    hits = make_hit_file((88.5, "3.40.50.300"), (91.5, "3.40.50.300"))
    write_folder(
        tmp_path / "hits/ecoli", {f"E{number}_search.tsv": hits for number in (1, 2, 3)}
    )
    return tmp_path


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr("foldcensus.cli.build_session", lambda: spark)
    return lambda *args: main([str(arg) for arg in args])


def read_collated_lines(output_dir, organism):
    lines = []
    for text in read_folder_contents(
        output_dir / "collated" / f"organism={organism}", "*.csv"
    ).values():
        header, *data_lines, trailing_text = text.split("\r\n")
        assert (header, trailing_text) == ("id,mean_plddt,cath_id,count", "")
        lines += data_lines
    return sorted(lines)


def run_all_stages(spark, root_dir):
    return full_run.run_all_stages(
        list_organisms(spark, f"{root_dir}/in"),
        list_folders(spark, f"{root_dir}/in"),
        read_folders(spark, f"{root_dir}/hits"),
        f"{root_dir}/out",
    )


def test_annotate_writes_valid_reports_and_records_errors(spark, folders):
    output_dir = write_folder(
        folders / "hits/human", {"P1.parsed": "from an older run"}
    )
    for _ in range(2):
        status_df = annotate.annotate_folder(
            spark, "human", f"{folders}/in/human", output_dir
        )
        assert {
            row.structure_id: (row.status, row.error) for row in status_df.collect()
        } == {
            "P1": ("ok", None),
            "P2": ("ok", None),
            "P3": ("ok", None),
            "P4": ("empty", "no hit lines"),
            "P5": ("missing", "no hit file"),
            "P6": ("malformed", "line 3: bad_plddt"),
        }
        assert read_folder_contents(output_dir) == HUMAN_HITS | HUMAN_REPORTS


def test_cli_separate_jobs_write_expected_outputs(command_line, folders):
    organisms = ("human", "ecoli", "yeast")
    for organism in organisms:
        command_line(
            "annotate", organism, folders / "in" / organism, folders / "hits" / organism
        )
    report_args = [f"{organism}={folders}/hits/{organism}" for organism in organisms]
    for _ in range(2):
        command_line("collate", folders / "out", "--reports", folders / "hits")
        command_line("summarize", folders / "out", "--reports", *report_args)
        assert read_collated_lines(folders / "out", "human") == HUMAN_COLLATED
        assert read_folder_contents(folders / "out") == SUMMARIES
    assert not (folders / "out/collated/organism=yeast").exists()


def test_cli_rejects_missing_folder_before_writing_output(
    command_line, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        command_line("summarize", tmp_path, "--reports", f"human={tmp_path}/humna")
    assert "No such folder" in capsys.readouterr().err
    assert read_folder_contents(tmp_path) == {}


def test_cli_full_run_matches_separate_jobs(command_line, folders):
    input_args = "--structures", folders / "in", "--hit-files", folders / "hits"
    command_line("run", folders / "out", *input_args)
    assert read_folder_contents(folders / "out/reports/human") == HUMAN_REPORTS
    assert read_collated_lines(folders / "out", "human") == HUMAN_COLLATED
    assert read_folder_contents(folders / "out") == SUMMARIES


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folders, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "check_totals", raise_interrupted)
        run_all_stages(spark, folders)
    monkeypatch.setattr(full_run, "annotate", raise_interrupted)
    result_df = run_all_stages(spark, folders)
    assert read_folder_contents(folders / "out") == SUMMARIES
    assert ("human", "3.40.50.300", 2, 1, 70.0, 10.0) in result_df.collect()


def test_check_totals_raises_on_mismatch(spark):
    totals_df = spark.createDataFrame(
        [("human", 2), ("human", 3)], "organism STRING, count BIGINT"
    )
    reports_df = spark.createDataFrame([("human", 5)], "organism STRING, n_hits BIGINT")
    full_run.check_totals(totals_df, reports_df)
    with pytest.raises(full_run.TotalsMismatchError, match="human"):
        full_run.check_totals(totals_df.filter(col("count") > 2), reports_df)


def test_cli_parse_reports_zeros_for_header_only_file(command_line, folders):
    command_line("parse", folders / "out", "--hit-files", folders / "hits")
    empty_report = {"P4.parsed": "#P4 Results. mean plddt: 0\ncath_id,count\n"}
    assert (
        read_folder_contents(folders / "out/reports/human")
        == HUMAN_REPORTS | empty_report
    )
    assert len(read_folder_contents(folders / "out/reports/ecoli")) == 3


def test_annotate_keep_empty_includes_searches_without_hits(spark, folders):
    inputs = list_folders(spark, f"{folders}/in"), read_folders(
        spark, f"{folders}/hits"
    )
    status_df = annotate.annotate(*inputs, f"{folders}/out", keep_empty=True)
    assert ("human", "P4", "ok", None, 0, 0.0, []) in status_df.collect()
    assert set(read_folder_contents(folders / "out/reports/human")) == {
        *HUMAN_REPORTS,
        "P4.parsed",
    }


def test_cli_parse_strips_trailing_letters_only_with_legacy_ids(command_line, tmp_path):
    filenames = ("1abc_search.tsv", "1abe_search.tsv", "test_search.tsv")
    write_folder(
        tmp_path / "hits/human", dict.fromkeys(filenames, make_hit_file((50, "a")))
    )
    command_line("parse", tmp_path / "new", "--hit-files", tmp_path / "hits")
    command_line(
        "parse", tmp_path / "old", "--legacy-ids", "--hit-files", tmp_path / "hits"
    )
    default_names, legacy_names = (
        set(read_folder_contents(tmp_path / run / "reports/human"))
        for run in ("new", "old")
    )
    assert default_names == {"1abc.parsed", "1abe.parsed", "test.parsed"}
    assert legacy_names == {"1ab.parsed", ".parsed"}


def test_summaries_recover_partial_data_from_malformed_reports(spark, tmp_path):
    report_dirs = {"human": write_folder(tmp_path / "reports", DAMAGED_REPORTS)}
    summarize.collate_folders(spark, report_dirs, str(tmp_path))
    totals_df, stats_df = summarize.summarize_folders(spark, report_dirs, str(tmp_path))
    assert read_collated_lines(tmp_path, "human") == (
        "R4,50.0,a,1 R5,40.0,a,1 R5,40.0,b,x R5,40.0,c,3 R6,abc,a,1 my,30.0,a,1".split()
    )
    assert sorted(totals_df.collect()) == [
        ("human", "UNASSIGNED", 0, 1),
        ("human", "a", 5, 2),
    ]
    assert stats_df.first() == ("human", 4, 30.0, pytest.approx(21.602469))


def test_reports_without_families_overwrite_partition_with_header_only_csv(
    spark, tmp_path
):
    for body in ("a,1\n", ""):
        report = {"r.parsed": f"#r Results. mean plddt: 0\ncath_id,count\n{body}"}
        report_dirs = {"human": write_folder(tmp_path / "reports", report)}
        summarize.collate_folders(spark, report_dirs, str(tmp_path))
    part_files = read_folder_contents(tmp_path / "collated/organism=human", "*.csv")
    assert list(part_files.values()) == ["id,mean_plddt,cath_id,count\r\n"]


def test_csv_exports_use_minimal_quoting(spark, tmp_path):
    report = '#a,b Results. mean plddt:\ncath_id,count\nsay "x" , 1\n'
    report_dirs = {"x,y": write_folder(tmp_path / "reports", {"r.parsed": report})}
    summarize.collate_folders(spark, report_dirs, str(tmp_path))
    summarize.summarize_folders(spark, report_dirs, str(tmp_path))
    assert read_collated_lines(tmp_path, "x,y") == ['"a,b",,"say ""x"" ", 1']
    assert read_folder_contents(tmp_path) == {
        "x,y_cath_summary.csv": 'cath_id,count\r\nUNASSIGNED,0\r\n"say ""x"" ",1\r\n',
        "plDDT_means.csv": 'organism,mean plddt,plddt std\r\n"x,y",0.0,0.0\r\n',
    }


def test_cli_plan_restart_lists_pending_structures(spark, command_line, folders):
    command_line("plan-restart", "human", folders / "in/human", folders / "hits/human")
    for action, expected in {
        "parse": {"P1", "P2", "P3"},
        "search": {"P5", "P6"},
    }.items():
        pending_df = spark.read.parquet(f"{folders}/hits/human/to_{action}.parquet")
        assert {row.structure_id for row in pending_df.collect()} == expected


def test_cli_annotate_vectors_writes_hits_and_reports(
    spark, command_line, awkward_dir, tmp_path
):
    command_line("annotate-vectors", awkward_dir, tmp_path, "-k", 2, "--min-score", 0.7)
    hits_df = spark.read.parquet(f"{tmp_path}/hits.parquet")
    assert hits_df.agg(F.max("rank"), F.min("score") >= 0.7).first() == (2, True)
    n_structures = hits_df.select("organism", "structure_id").distinct().count()
    assert len(list(tmp_path.glob("reports/*/*.parsed"))) == n_structures


def test_cli_query_saves_result_as_parquet(spark, command_line, awkward_dir, tmp_path):
    command_line("query", "top_families", awkward_dir, "--save", tmp_path / "top")
    assert spark.read.parquet(f"{tmp_path}/top").agg(F.max("rank")).first()[0] == 10
