"""Test the structure inspection and folder repair jobs against hand-calculated results.

All file contents, including the corrupt ones, are synthetic.
"""

import os

import pytest

from foldcensus.cli import main
from foldcensus.operators import atoms
from foldcensus.plans import curation
from foldcensus.schemas import STORED_HITS_SCHEMA
from foldcensus.sources.folders import read_folders
from tests.support import (
    NOON,
    make_files_df,
    read_folder_contents,
    make_hit_file,
    write_folder,
)


def make_atom_line(residue, plddt, serial=1):
    return f"ATOM  {serial:5}  CA  ALA A{residue:>4}{'':34}{plddt:>6}"


def model(*lines):
    return "".join(f"{line}\n" for line in (*lines, "END"))


def make_report(name, mean=50):
    return f"#{name} Results. mean plddt: {mean}\r\ncath_id,count\r\nx,1\r\n"


def test_deduplicates_structures_with_identical_atoms(spark, tmp_path):
    original = model(make_atom_line(1, 50), make_atom_line(2, 60))
    other = model(make_atom_line(9, 90))
    reformatted = (
        f"REMARK\r\n{make_atom_line(1, 50, 7)}  C\r\n{make_atom_line(2, 60, 8)}\r\nEND"
    )
    own_files = {
        "b.pdb": original,
        "b.v2.pdb": original,
        "twin.pdb": other,
        "twin.v2.pdb": other,
    }
    external_files = {
        "a.pdb": reformatted,
        "cut.pdb": original[:-4],
        "swap.pdb": model(make_atom_line(2, 60), make_atom_line(1, 50)),
    }
    external_files = read_folders(
        spark, {"ecoli": write_folder(tmp_path / "given", external_files)}
    )
    sources = {"own": make_files_df(spark, own_files), "given": external_files}
    duplicates = curation.find_duplicates(sources, str(tmp_path))
    assert sorted(row.file_name for row in duplicates.collect()) == [
        "a.pdb",
        "b.pdb",
        "b.v2.pdb",
    ]
    assert {row[4:] for row in duplicates.collect()} == {
        (2, 3, 2, "own", "human", "b.pdb")
    }
    to_search = spark.read.parquet(f"{tmp_path}/to_search.parquet").collect()
    assert (
        sorted(row.file_name[:-4] for row in to_search)
        == "b cut swap twin twin.v2".split()
    )


def test_repair_reports_restores_truncated_ids(spark, tmp_path, monkeypatch):
    reports = {
        f"{name}.parsed": make_report(name)
        for name in ("a 1", "2", "3", "3e", "4", "5", "9")
    }
    reports |= {"0.parsed": make_report("9"), "5e.parsed": "#5e Results. mean plddt: 5"}
    reports_dir = write_folder(tmp_path / "old", reports)
    os.utime(tmp_path / "old/9.parsed", (0, 0))
    input_names = [
        "a 1e.pdb",
        "2a.pdb",
        "2c_search.tsv",
        "3e.pdb",
        "4.pdb",
        "4e.pdb",
        "5e_search.tsv",
    ]
    input_dir = write_folder(tmp_path / "inputs", dict.fromkeys(input_names, ""))
    monkeypatch.setattr("foldcensus.cli.build_session", lambda: spark)
    folder_args = f"--structures=human={input_dir}", f"--hit-files=human={input_dir}"
    main(
        [
            "repair-reports",
            str(tmp_path),
            f"--reports=human={reports_dir}",
            *folder_args,
        ]
    )
    assert read_folder_contents(tmp_path / "repaired/human") == {
        f"{name}.parsed": make_report(name) for name in ("a 1e", "3e", "4", "5e", "9")
    }
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine.parquet").collect()
    actions = {row.file_name[:-7]: row.action for row in quarantined}
    assert actions == {
        "0": "copy",
        "2": "ambiguous",
        "3": "superseded",
        "5e": "damaged",
    }
    assert all(row.content == reports[row.file_name] for row in quarantined)
    assert read_folder_contents(reports_dir) == reports


def test_extract_domains_uses_best_hit_residue_range(spark, tmp_path):
    lines = [
        make_atom_line(1, 10),
        make_atom_line(2, 20),
        make_atom_line(2, 20),
        make_atom_line(3, "******"),
    ]
    lines += [make_atom_line("3a", 1), make_atom_line(3, 1)[:65]]
    ranges = [
        (1, 2, 3, 0.5),
        (1, 1, 2, 0.9),
        (1, 1, 1, 0.9),
        (2, 3, 3, 0.1),
        (2, 2, 1, 0.9),
    ]
    hits = [
        (
            "P",
            "human",
            position,
            None,
            f"hit {position}",
            *span,
            None,
            score,
            None,
            NOON,
            NOON,
        )
        for position, (*span, score) in enumerate(
            [*ranges, (3, 8, 9, 0.5), (4, 1, 3, None)]
        )
    ]
    files = make_files_df(spark, {"P.pdb": "\r".join(lines)})
    domains = curation.extract_domains(
        files, spark.createDataFrame(hits, STORED_HITS_SCHEMA), str(tmp_path)
    )
    assert sorted(row[2:] for row in domains.collect()) == [
        (1, "hit 1", 1, 2, 3, pytest.approx(50 / 3), model(*lines[:3])),
        (2, "hit 3", 3, 3, 1, None, model(lines[3])),
    ]
    empty_domains = spark.read.parquet(f"{tmp_path}/empty_domains.parquet")
    assert empty_domains.collect() == [("human", "P", 3, "hit 5", 8, 9)]


def test_hits_overestimate_whole_model_confidence(spark):
    models = {
        "a.pdb": model(make_atom_line(1, 90), make_atom_line(2, 70)),
        "b.pdb": model(make_atom_line(1, 40)),
    }
    models |= {
        "c.pdb": model(make_atom_line(1, 30)),
        "none.pdb": model(),
        "cut.pdb": make_atom_line(1, 1),
    }
    models |= {"bad.pdb": model(make_atom_line(1, 1), make_atom_line(2, "nan"))}
    models |= dict.fromkeys(["twin.pdb", "twin.v2.pdb"], model(make_atom_line(1, 1)))
    hit_files = {
        "a": make_hit_file((95, "x"), (85, "x")),
        "b": make_hit_file(),
        "cut": make_hit_file((1, "x")),
    }
    hit_files = make_files_df(
        spark, {f"{name}_search.tsv": text for name, text in hit_files.items()}
    )
    organisms = spark.createDataFrame([("human",), ("yeast",)], "organism STRING")
    rows = atoms.compare_whole_model_confidence(
        make_files_df(spark, models), hit_files, organisms
    )
    assert sorted(rows.collect()) == [
        ("human", 1, 2, 4, 90, 80, 35, 50, pytest.approx(700**0.5)),
        ("yeast", *[0] * 8),
    ]
