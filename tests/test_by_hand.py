"""Test the analytical queries on a small synthetic dataset against hand-calculated results.

The data includes a duplicate hit, tied scores, a gap in domain numbers, a reversed range, missing
values, boundary values, an unlisted organism and an organism with no data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from math import nan, sqrt
from statistics import stdev

import pytest

from foldcensus.queries import get_all_queries
from tests import awkward_tables
from tests.support import NOON, make_hit_file, make_hit_line

A, B, C = "1.10.8.10", "1.10.9.1", "2.60.40.10"

# Structure, organism, position, pLDDT, label, domain, first and last residue, target, score.
HITS = [
    ("P1", "human", 1, 80, A, 1, 1, 10, 1, 0.9),
    ("P1", "human", 1, 80, A, 1, 1, 10, 1, 0.9),
    ("P1", "human", 2, 60, B, 1, 5, 20, 2, 0.9),
    ("P1", "human", 3, 70, A, 2, 21, 30, 1, 0.8),
    ("P1", "human", 4, nan, B, 3, 41, 50, 2, 0.7),
    ("P2", "human", 1, 50, B, 1, 1, 10, 2, 0.75),
    ("P2", "human", 2, 50, A, 1, 10, 1, 99, 0.5),
    ("P2", "human", 3, 50, A, 2, 11, 20, 2, 0.6),
    ("P2", "human", 4, 50, A, 4, 31, 40, 1, 0.6),
    ("P1", "ecoli", 1, 90, A, 1, 1, 10, 1, None),
    ("P1", "ecoli", 2, 110, None, 2, 11, 20, None, 0.4),
    ("P2", "ecoli", 1, 40, B, None, 1, 5, 2, 0.3),
    ("P1", "yeast", 1, None, C, 1, 1, 5, 3, 0.2),
]


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def make_vector(*values):
    return [*values, *[0] * (64 - len(values))]


TABLES = {
    "organisms": [("human", "x"), ("ecoli", "x"), ("no data", "x")],
    "stored_hits": [(*hit, None, NOON, NOON) for hit in HITS],
    "library_domains": [
        *[
            (1, A, make_vector(1)),
            (2, B, make_vector(3, 4)),
            (3, C, make_vector(0, 0, 1)),
            (4, None, []),
        ],
        *[
            (5, B, make_vector(3, 4)),
            (6, B, make_vector(4, 3)),
            (7, A, make_vector(8, 6)),
        ],
    ],
    "query_domains": [
        (1, "human", "P1", 70, make_vector(2), NOON),
        (2, "ecoli", "P2", 70, make_vector(0, 0, 0, 1), NOON),
        (3, "human", "P2", 90, make_vector(0), NOON),
    ],
    "family_changes": [(A, "interim"), ("interim", C), (B, None)],
    "search_attempts": [
        *[(1, "human", "P1", "w1", at(0), at(10), 1, "killed at 12\n\n", NOON)] * 2,
        (2, "human", "P1", "w2", at(10), at(30), 0, "a warning", NOON),
        (3, "human", "P2", "w1", at(5), at(25), 1, "trace\n killed at 7 ", NOON),
        (4, "human", "P2", None, at(5), None, None, None, NOON),
    ],
    "structure_files": [
        ("P1.pdb", "human", NOON),
        ("P2.pdb", "human", NOON),
        ("1abc.pdb", "human", at(1)),
    ],
    "hit_files": [
        ("P1_search.tsv", "human", NOON, make_hit_file((1, A), (1, B), (1, A))),
        ("P2_search.tsv", "human", NOON, make_hit_file((1, A))),
        ("1abc_search.tsv", "human", NOON, make_hit_file(("n/a", A))),
        ("1abe_search.tsv", "human", NOON, None),
    ],
    "report_files": [
        ("P1.parsed", "human", NOON, f"#P1: 1\nheader\n{C},1\n{A},1\n{C},1\n"),
        ("P9.parsed", "human", NOON, "#P9: 5\nheader\nx,1\ny,z\nno comma\nx,2\n"),
    ],
}

LOCAL_NOON = NOON.astimezone().replace(tzinfo=None)
BANDS = "very_low", "low", "confident", "very_high"
HUMAN_PLDDT = (61.25, 22.5 / sqrt(2))
ECOLI_PLDDT = (70, 60 / sqrt(2))

EXPECTED_RESULTS = {
    "best_hit_per_domain": [
        ("human", "P1", 1, 1, A, 1, 0.9, 2, B, 0.9),
        ("human", "P1", 2, 3, A, 1, 0.8, 1, None, None),
        ("human", "P1", 3, 4, B, 2, 0.7, 1, None, None),
        ("human", "P2", 1, 1, B, 2, 0.75, 2, A, 0.5),
        ("human", "P2", 2, 3, A, 2, 0.6, 1, None, None),
        ("human", "P2", 4, 4, A, 1, 0.6, 1, None, None),
        ("ecoli", "P1", 2, 2, "None", None, 0.4, 1, None, None),
        ("yeast", "P1", 1, 1, C, 3, 0.2, 1, None, None),
    ],
    "family_confusion": [(A, B, 2, 1, 0.125, 2)],
    "domain_order_bias": [(A, B, 1, 1, 1)],
    "tandem_repeats": [("human", "P1", 1, 2, A)],
    "domain_architectures": [
        (f"{A}>{A}>{B}", 3, 1, 1),
        (f"{B}>{A}>{A}", 3, 1, 1),
        (C, 1, 1, 1),
    ],
    "residue_coverage": [
        ("human", "P1", 40, 2, 10),
        ("human", "P2", 30, 2, 10),
        ("ecoli", "P1", 10, 1, 0),
        ("ecoli", "P2", 5, 1, 0),
        ("yeast", "P1", 5, 1, 0),
    ],
    "family_cooccurrence": [(A, B, 2, 1, 2 * 5 / (3 * 3))],
    "domain_fusions": [(A, B, 1, 1, "human")],
    "family_network_components": [(A, A, 2, 1), (B, A, 2, 1), (C, C, 1, 0)],
    "top_families": [
        ("human", 1, A, 6, 2 / 3, 2 / 3),
        ("human", 2, B, 3, 1 / 3, 1),
        ("ecoli", 1, A, 1, 0.5, 0.5),
        ("ecoli", 2, B, 1, 0.5, 1),
        ("yeast", 1, C, 1, 1, 1),
    ],
    "family_hierarchy_rollup": [
        *[("human", "1", 1, 9, 2, 2), ("human", "1.10", 2, 9, 2, 2)],
        *[("human", "1.10.8", 3, 6, 2, 1), ("human", A, 4, 6, 2, 1)],
        *[("human", "1.10.9", 3, 3, 2, 1), ("human", B, 4, 3, 2, 1)],
        *[("ecoli", "1", 1, 2, 2, 2), ("ecoli", "1.10", 2, 2, 2, 2)],
        *[("ecoli", "1.10.8", 3, 1, 1, 1), ("ecoli", A, 4, 1, 1, 1)],
        *[("ecoli", "1.10.9", 3, 1, 1, 1), ("ecoli", B, 4, 1, 1, 1)],
        *[("yeast", "2", 1, 1, 1, 1), ("yeast", "2.60", 2, 1, 1, 1)],
        *[("yeast", "2.60.40", 3, 1, 1, 1), ("yeast", C, 4, 1, 1, 1)],
    ],
    "human_ecoli_comparison": [
        (A, 6, 1, "both", 2 / 3, 0.5, 4 / 3),
        (B, 3, 1, "both", 1 / 3, 0.5, 2 / 3),
    ],
    "organism_similarity": [
        ("ecoli", "human", 2, 1, 9 / sqrt(2 * 45)),
        ("ecoli", "yeast", 0, 0, 0),
        ("human", "yeast", 0, 0, 0),
    ],
    "family_conservation": [("x", A, 2, 2, True, True), ("x", B, 2, 2, True, True)],
    "family_enrichment": [
        *(("human", family, 2, 1.2, 0.3, 0.5) for family in (A, B)),
        *(("ecoli", family, 1, 1.2, 0.9, 0.9) for family in (A, B)),
        ("yeast", C, 1, 0.2, 0.2, 0.5),
    ],
    "family_rarefaction": [
        (organism, percent, *(lower_counts if percent <= 50 else upper_counts))
        for organism, lower_counts, upper_counts in [
            ("human", (1, 2), (2, 2)),
            ("ecoli", (1, 1), (2, 2)),
            ("yeast", (1, 1), (1, 1)),
        ]
        for percent in range(10, 101, 10)
    ],
    "family_confidence": [
        (A, 7, 470 / 7, stdev([80, 80, 70, 50, 50, 50, 90]), 70, 4 / 7),
        (B, 3, 50, 10, 50, 0),
    ],
    "confidence_bands": [
        *(("human", band, n, n / 2) for band, n in zip(BANDS, [0, 1, 1, 0])),
        *(("ecoli", band, n, n / 2) for band, n in zip(BANDS, [1, 0, 0, 1])),
        *(("no data", band, 0, None) for band in BANDS),
    ],
    "structure_confidence": [
        ("human", "P1", 72.5, 61.25, sqrt(0.5), False),
        ("human", "P2", 50, 61.25, -sqrt(0.5), False),
        ("ecoli", "P1", 100, 70, sqrt(0.5), False),
        ("ecoli", "P2", 40, 70, -sqrt(0.5), False),
    ],
    "hit_store_quality": [
        ("human", True, 9, 1, 0, 0, 1, 1, 1),
        ("ecoli", True, 3, 0, 1, 1, 0, 1, 0),
        ("yeast", False, 1, 1, 0, 0, 0, 0, 0),
    ],
    "library_usage": [
        (1, A, 5, 3, 2, 0.9),
        (2, B, 5, 3, 2, 0.9),
        (3, C, 1, 1, 1, 0.2),
        *(
            (target, label, 0, 0, 0, None)
            for target, label in enumerate([None, B, B, A], 4)
        ),
    ],
    "export_reports": [
        ("human", "P1.parsed", 72.5, f"{A},3;{B},2", True),
        ("human", "P2.parsed", 50, f"{B},1;{A},3", True),
        ("ecoli", "P1.parsed", 100, f"{A},1;None,1", True),
        ("ecoli", "P2.parsed", 40, f"{B},1", True),
        ("yeast", "P1.parsed", 0, f"{C},1", True),
    ],
    "reload_csv_exports": [
        *(("human", *total, *HUMAN_PLDDT) for total in [(A, 6, 2), (B, 3, 2)]),
        ("human", "UNASSIGNED", 0, 0, *HUMAN_PLDDT),
        *(("ecoli", label, 1, 1, *ECOLI_PLDDT) for label in (A, B, "None")),
        ("ecoli", "UNASSIGNED", 0, 0, *ECOLI_PLDDT),
        ("no data", "UNASSIGNED", 0, 0, 0, 0),
    ],
    "worker_reliability": [
        ("w1", 2, 2, None, 1, sqrt(3), False),
        ("w2", 1, 0, 20, 0, -sqrt(3), False),
    ],
    "search_failure_causes": [("1", "killed at #", 2, 2, 1), ("lost", "", 1, 1, 0)],
    "search_cost": [("human", 4, 3, 50, 30, 2)],
    "search_retry_queue": [
        ("human", "P2", 2, 4, None),
        ("human", "1abc", 0, None, None),
    ],
    "reconcile_folders": [
        ("human", "P2", True, True, False),
        ("human", "1abc", True, True, False),
        ("human", "1abe", False, True, False),
        ("human", "P9", False, False, True),
    ],
    "stale_hit_files": [
        ("human", "P2", False, True, 4),
        ("human", "1abc", True, False, None),
    ],
    "legacy_id_collisions": [("human", "1abc", "1ab", 2), ("human", "1abe", "1ab", 2)],
    "rerun_changes": [
        ("human", "P1", A, 1, 2, "recounted"),
        ("human", "P1", B, 0, 1, "gained"),
        ("human", "P1", C, 2, 0, "lost"),
    ],
    "annotate_structures": [
        ("human", "P1", "ok", 3, 1, f"{A},2;{B},1"),
        ("human", "P2", "ok", 1, 1, f"{A},1"),
        ("human", "1abc", "malformed", None, None, None),
    ],
    "run_outcome_counts": [
        ("human", 3, 3, 0, 0, 0, 1, 2, 2 / 3),
        *((organism, *[0] * 7, None) for organism in ("ecoli", "no data")),
    ],
    "restart_plan": [
        ("human", "P1", "done"),
        ("human", "P2", "parse"),
        ("human", "1abc", "search"),
    ],
    "damaged_report_audit": [("human", "P9.parsed", 6, 4, 2, 1, True)],
    "hit_layout_drift": [("header", 3, 1, 2, LOCAL_NOON, 1, None, None, True)],
    "hit_metadata_keys": [("cath", "string", 5, 3)],
    "quarantine_hit_lines": [
        ("human", "1abc_search.tsv", 2, "bad_plddt", make_hit_line("n/a", A), 0)
    ],
    "compact_hit_store": [
        ("human", 9, 8, 2, 1),
        ("ecoli", 3, 3, 2, 0),
        ("yeast", 1, 1, 1, 0),
    ],
    "export_hit_files": [
        ("human", "P1_search.tsv", 4, 72.5, f"{A};{A};{B};{A}"),
        ("human", "P2_search.tsv", 4, 50, f"{B};{A};{A};{A}"),
        ("ecoli", "P1_search.tsv", 2, 100, f"{A};None"),
        ("ecoli", "P2_search.tsv", 1, 40, B),
    ],
    "rerun_report_upsert": [
        ("human", "P1", "replaced", 1, 4),
        ("human", "P2", "inserted", 1, 3),
        ("human", "P9", "kept", 5, 6),
    ],
    "relabel_families": [
        (A, "moved", C, 2, 7),
        (B, "withdrawn", "UNASSIGNED", 1, 4),
        (C, "unchanged", C, 0, 1),
    ],
    "domain_search": [
        *[(1, 1, "human", "P1", 1, A, 1), (1, 2, "human", "P1", 6, B, 0.8)],
        *[(1, 3, "human", "P1", 7, A, 0.8), (1, 4, "human", "P1", 2, B, 0.6)],
        *[(1, 5, "human", "P1", 5, B, 0.6), (2, 1, "ecoli", "P2", 1, A, 0)],
        *[(2, 2, "ecoli", "P2", 2, B, 0), (2, 3, "ecoli", "P2", 3, C, 0)],
        *[(2, 4, "ecoli", "P2", 5, B, 0), (2, 5, "ecoli", "P2", 6, B, 0)],
    ],
    "candidate_families": [(1, A, 2, 1, 1, 2), (1, B, 1, 0.8, 6, 2)],
    "novel_domains": [(2, "ecoli", "P2", 70, 1, 0)],
    "search_agreement": [("human", 1, 0, 0, 0.5), ("ecoli", 1, 0, 1, 0)],
    "library_label_check": [(7, A, B, 3)],
    "family_representatives": [(A, 2, 1, 0.8), (B, 3, 2, 0.98), (C, 1, 3, None)],
    "score_cutoff_curve": [
        (percent, assigned, 2, assigned / 6, 2 / assigned)
        for percent, assigned in zip(range(0, 100, 5), [6, *[5] * 16, 4, 4, 4])
    ],
    "stream_search_progress": [("human", LOCAL_NOON, 4, 3, 20)],
    "stream_hit_ingest": [
        (organism, NOON.date(), n_hits, n_structures, 0)
        for organism, n_hits, n_structures in [
            ("human", 8, 2),
            ("ecoli", 3, 2),
            ("yeast", 1, 1),
        ]
    ],
    "stream_domain_search": [
        (1, "matched", 1, A, 1),
        (2, "unmatched", None, None, None),
        (3, "unusable", None, None, None),
    ],
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    data_dir = awkward_tables.write(TABLES, tmp_path_factory.mktemp("few"))
    queries = get_all_queries()
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).collect(), queries[name]
            )
            for name in EXPECTED_RESULTS
        }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(runs, name):
    def approx_if_numeric(value):
        return pytest.approx(value) if type(value) in (int, float) else value

    rows = sorted(map(tuple, runs[name].result()))
    assert rows == [
        tuple(map(approx_if_numeric, row)) for row in sorted(EXPECTED_RESULTS[name])
    ]


def test_frequent_family_sets_require_at_least_five_proteins(spark, tmp_path):
    proteins = [[A, B, C]] * 4 + [[A, B, B], [C], ["UNASSIGNED"]]
    hits = [
        (f"P{index}", "human", position, 50, label)
        for index, labels in enumerate(proteins)
        for position, label in enumerate(labels)
    ]
    data_dir = awkward_tables.write({"stored_hits": hits}, tmp_path)
    rows = get_all_queries()["frequent_family_sets"](spark, data_dir).collect()
    assert rows == [(f"{A};{B}", 2, 5, 5 / 6)]
