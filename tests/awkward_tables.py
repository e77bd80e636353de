"""Small input tables with many edge cases and ties, and one heavily skewed key.

All data is synthetic, including the corrupted file contents and error messages.
"""

import math
import random
from datetime import timedelta
from itertools import cycle, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldcensus.schemas import TABLE_SCHEMAS
from tests.support import NOON, make_hit_line

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}

ORGANISMS = [
    "human",
    "human",
    "ecoli",
    "Ecoli",
    "ør vika",
    "007",
    "a/b=c%41",
    'q"x,y',
    "",
    "..",
]
IDS = [
    *(f"P{number}" for number in range(12)),
    *(
        "1abc",
        "1abe",
        "1ab",
        "test",
        "_u",
        "a b",
        "a+b",
        "a%20b",
        "a,b",
        "a:b",
        "modèle_β",
        "𝛂",
    ),
    "L" * 200,
]
FAMILIES = (
    "1.10.8.10 1.1.8.10 1.10.8.100 1.10.80.1 2.60.40.10 3.40.50.300 10.1.1.1".split()
)
EDGE_CASE_LABELS = [
    *(
        None,
        "",
        "None",
        "UNASSIGNED",
        "unassigned",
        "2.50",
        "1.10.8.10 ",
        "1.10.8.10\n",
    ),
    *('say "x"\t\\', "a,b", "١.٢.٣.٤"),
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]

EDGE_PLDDTS = [*MISSING_VALUES, -1.0, 50.0, 70.0, 90.0, 101.0]
VALID_NUMBERS = [
    *("80", "70.25", " 7.5e1 ", "-3", "+.5", "5."),
    *("131.5", "0.0001", "\xa060\x85", '"90"'),
]
INVALID_NUMBERS = [
    "",
    "n/a",
    "nan",
    "inf",
    "1d",
    "1_0",
    "77,5",
    "1e999",
    "0x10",
    ".",
    "١٢",
    "1 2",
]
VALID_METADATA = [
    '{"cath": null}',
    '{"cath": ""}',
    '"{""cath"": ""2.20"",\t""res"": 1}"',
    '"{""cath"": ""unclosed""}',
    '"{""cath"":" "after"}',
    ' { "cath" : "1.10.8.10 " } ',
    '{"cath": 1, "cath": "last"}',
    '{"cath": "first", "cath": null}',
    '{"cath": "first", "c\\u0061th": "escaped\\u002ekey"}',
    '{"was": {"cath": 1, "cath": 2}, "cath": "nested", "ok": true, "n": -1.5e3, "tags": []}',
    '{"cath": "a\\"b\\\\", "": "β"}',
    '{"note": "' + "long \\n" * 20_000 + '", "cath": "3.40.50.300"}',
    '{"cath": "1.10.8.10"}\textra',
]
INVALID_METADATA = [
    *(
        "",
        "{}",
        "bad",
        "null",
        "1.5",
        "{'cath':'a'}",
        '{"CATH": "a"}',
        '[{"cath": "a"}]',
    ),
    *(
        '{"cath": 1.10}',
        '{"cath": ["a"]}',
        '{"cath": true}',
        '{"cath": "a", "cath": {}}',
    ),
    *(
        '{"cath": "a"} x',
        '{"cath": "a"},{"end":null}]',
        '{"cath": "a",}',
        '{"cath": "a"',
    ),
    *(
        '{"cath": "a',
        '{"cath": "a", "x": NaN}',
        '{"cath": "a", "x": 01}',
        '{"cath": "\\q"}',
    ),
    *('{"was": {"cath": "a"}}', '{"cath": "a\x01"}'),
]
TITLES = [
    *("", " \t", "no colon", "12.5", "## my id Results: x: 1e1 ", "#: nan", "# x: 3"),
    "#a Results. mean plddt: unknown",
]
BODY_LINES = [
    *(
        "",
        "a,1,x",
        "b,x",
        "b,",
        ",4",
        " a , +007\t",
        "a,-2",
        "a,1.0",
        "a",
        "cath_id,count",
    ),
    *("UNASSIGNED,3", "unassigned,1", '"q",2', "a,0", "a,9223372036854775808"),
]
ERRORS = [
    *(
        None,
        "",
        " \n\n",
        "killed at step 12\n",
        "trace\r\n  killed at step 345 \r\n\t\r\n",
    ),
    *("first\rOut of memory: 1.5 GB", "bad digit ٣\xa0"),
]


def build_tables():
    rng = random.Random(11)
    library, domains = _vectors(rng)
    organism_names = sorted({*ORGANISMS, "no data", "flat"} - {"Ecoli"})
    tables = {
        "organisms": list(zip(organism_names, cycle([None, "x", "y", "x"]))),
        "structure_files": _generate_files(rng, ".pdb", _generate_structure_lines),
        "hit_files": _generate_files(rng, "_search.tsv", _generate_hit_lines),
        "report_files": _generate_files(rng, ".parsed", _generate_report_lines),
        "stored_hits": _generate_stored_hits(rng),
        "query_domains": domains,
        "library_domains": library,
        "family_changes": _generate_family_changes(),
        "search_attempts": _generate_attempts(rng),
    }
    reformatted_files = [
        (f"re-{name}", organism, timestamp, content and "REMARK\r" + content)
        for name, organism, timestamp, content in tables["structure_files"][::3]
    ]
    return tables | {
        "submitted_files": reformatted_files + tables["structure_files"][::2]
    }


def write(tables, folder):
    """Write each table to ``folder`` as Parquet. Tables not in ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type]) for column, sql_type in fields
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def _default_or_random(rng, default, alternatives, probability=0.15):
    return rng.choice(alternatives) if rng.random() < probability else default


def _random_timestamp(rng):
    """Pick from a small set of timestamps, so ties and gaps of exactly one day are common."""
    return NOON + timedelta(
        hours=12 * rng.randint(-2, 2), microseconds=_default_or_random(rng, 0, [-1, 1])
    )


def _generate_files(rng, suffix, make_lines):
    rows = []
    for organism in dict.fromkeys(ORGANISMS):
        names = [name + suffix for name in IDS if rng.random() < 0.85]
        names += [
            f"P0.v2{suffix}",
            f".P1{suffix}",
            f"P2{suffix}.bak",
            f"P3{suffix.upper()}",
        ]
        names += [suffix]
        for name in names:
            newline = _default_or_random(rng, "\n", ["\r\n", "\r"], 0.3)
            content = newline.join(make_lines(rng)) + _default_or_random(
                rng, newline, ["", "", newline * 2]
            )
            timestamp = _random_timestamp(rng)
            rows.append(
                (
                    name,
                    organism,
                    timestamp,
                    _default_or_random(rng, content, [None, "", "\n"], 0.06),
                )
            )
    return rows


def _generate_structure_lines(rng):
    residue_numbers = iter(["31", "+46 ", "31", "6A", "-4"])

    def make_atom_line():
        residue = _default_or_random(
            rng, rng.choice(["ALA", "GLY"]), ['A"\\', "é\tβ", "   "]
        )
        plddt = f"{rng.uniform(20, 99):6.2f}"
        confidence = _default_or_random(
            rng, plddt, ["******", '"1.5"', "\t7", ""], 0.08
        )
        return (
            f"ATOM{' ' * 13}{residue}  {next(residue_numbers):>4}{' ' * 34}{confidence}"
        )

    atoms = [make_atom_line() for _ in range(rng.randint(0, 5))]
    return (
        ["HEADER ATOM"] * rng.randint(0, 1)
        + atoms
        + [_default_or_random(rng, "END", ["END ", "ENDMDL"])]
    )


def _generate_hit_lines(rng):
    def make_line():
        plddt = _default_or_random(
            rng, rng.choice(VALID_NUMBERS), INVALID_NUMBERS, 0.04
        )
        metadata = _default_or_random(
            rng,
            _default_or_random(rng, None, VALID_METADATA, 0.3),
            INVALID_METADATA,
            0.08,
        )
        text = make_hit_line(plddt, rng.choice([*FAMILIES, "UNASSIGNED"]), metadata)
        return _default_or_random(
            rng, text, ["", " ", text[2:], '"a\tb"' + text[1:], '"' + text], 0.06
        )

    header = _default_or_random(
        rng, "header", ["", make_hit_line(50, "lost header"), 'a\t"b\tc"\td\t"e""f"']
    )
    return [header, *(make_line() for _ in range(rng.randint(0, 6)))]


def _generate_report_lines(rng):
    title = _default_or_random(
        rng, f"#{rng.choice(IDS)} Results. mean plddt: {rng.uniform(0, 99)}", TITLES
    )
    pairs = (
        f"{rng.choice(FAMILIES)},{rng.randint(1, 2)}" for _ in range(rng.randint(0, 5))
    )
    lines = [
        title,
        "cath_id,count",
        *(_default_or_random(rng, pair, BODY_LINES, 0.2) for pair in pairs),
    ]
    return _default_or_random(rng, lines, [lines[:1]], 0.05)


def _generate_stored_hits(rng):
    hit_counts = {
        structure: rng.randint(0, 8) for structure in product(ORGANISMS, [*IDS, "../x"])
    }
    hit_counts["human", "P0"] = sum(hit_counts.values()) // 2
    rows = []
    for (organism, name), n_hits in hit_counts.items():
        for position in range(n_hits):
            start = rng.randrange(1, 90, 5)
            searched_at = _random_timestamp(rng)
            rare_family = f"4.{rng.randint(1, 3)}.1.{rng.randint(1, 25)}"
            code = rng.choice([*FAMILIES, *FAMILIES[:1] * 4, rare_family])
            family = _default_or_random(rng, code, EDGE_CASE_LABELS)
            hit = (
                *(name, organism, position - 2),
                _default_or_random(
                    rng, round(rng.uniform(30, 99), 1), EDGE_PLDDTS, 0.3
                ),
                family,
                _default_or_random(
                    rng, rng.randint(1, 2 + n_hits // 3), [None, -1, 2**31 - 1], 0.1
                ),
                _default_or_random(rng, start, [None, -4], 0.05),
                _default_or_random(
                    rng, start + rng.choice([-5, 0, 4, 9, 30]), [None], 0.05
                ),
                _default_or_random(rng, rng.randint(-5, 130), [None, 3, 3, 3], 0.4),
                _default_or_random(
                    rng, rng.choice([0.0, 0.5, 0.75, 0.9]), MISSING_VALUES
                ),
                _default_or_random(rng, rng.random(), MISSING_VALUES),
                searched_at,
                searched_at + timedelta(hours=rng.choice([0, 24, 25, 24 * 30])),
            )
            rows += [hit] * _default_or_random(rng, 1, [2, 3], 0.1)
    default_fields = (None,) * 6 + (NOON, NOON)
    for n_hits in (1, 3, 7):
        rows += [
            (f"S{n_hits}", "flat", position, 70.1, "2.50", *default_fields)
            for position in range(n_hits)
        ]
    rows.append(("alone", "single", 1, 55.0, "9.9.9.9", *default_fields))
    rows.append(("alone", "blank", 1, None, None, *default_fields))
    # A chain long enough that its ranges and repeats cross the scan's chunk boundaries.
    ranges = [
        (65500, 65535),
        (65536, 65540),
        (65600, 200000),
        (131000, 131100),
        (262150, 262160),
    ]
    for position, (start, end) in enumerate(ranges):
        values = (
            position,
            80.0,
            FAMILIES[0],
            65533 + position,
            start,
            end,
            1,
            0.5,
            0.5,
        )
        rows.append(("giant", "ecoli", *values, NOON, NOON))
    rng.shuffle(rows)
    return rows


def _generate_attempts(rng):
    rows = []
    for attempt_id in rng.sample(range(-100, 2000), 600):
        structure = _default_or_random(
            rng, (rng.choice(ORGANISMS), rng.choice(IDS)), [("human", "P1")], 0.35
        )
        started_at = _random_timestamp(rng) + timedelta(
            minutes=rng.choice([0, 0, 10, 20])
        )
        finished_at = started_at + timedelta(
            seconds=rng.choice([-1, 0, 0.25, 600, 600, 5000])
        )
        attempt = (
            *(attempt_id, *structure, rng.choice([None, "w1", "w2", ""])),
            *(
                started_at,
                _default_or_random(rng, finished_at, [None]),
                rng.choice([0, 0, 0, 1, -9, None]),
            ),
            *(rng.choice(ERRORS), _random_timestamp(rng)),
        )
        rows += [attempt] * _default_or_random(rng, 1, [2])
    return rows


def _generate_family_changes():
    chain = [FAMILIES[0], *(f"8.8.8.{step}" for step in range(20))]
    return [
        *zip(chain, chain[1:]),
        *(
            (FAMILIES[1], FAMILIES[1]),
            (FAMILIES[2], "x"),
            ("x", "y"),
            ("y", "z"),
            ("z", "x"),
        ),
        *(
            (FAMILIES[3], FAMILIES[4]),
            (FAMILIES[4], None),
            ("", "2.50"),
            ("UNASSIGNED", "other"),
        ),
    ]


def _vectors(rng):
    normal = np.random.default_rng(5).standard_normal
    centroids = normal((12, 64))

    def sample_near(cluster, noise):
        return (centroids[cluster] + noise * normal(64)).astype(np.float32).tolist()

    ones = [1.0] * 63
    invalid_vectors = [
        None,
        [],
        ones,
        [0.0] * 64,
        [1.0] * 65,
        *([*ones, value] for value in MISSING_VALUES),
    ]
    library = [
        (
            _default_or_random(rng, FAMILIES[cluster], [*EDGE_CASE_LABELS, *FAMILIES]),
            sample_near(cluster, 0.4),
        )
        for cluster in rng.choices(range(7), k=90)
    ]
    library += [(label, library[0][1]) for label in FAMILIES] + [
        ("7.7.7.7", sample_near(7, 0.1))
    ]
    library += [(FAMILIES[0], vector) for vector in invalid_vectors]

    vectors = [
        sample_near(rng.randrange(11), rng.choice([0.25, 0.33, 0.5, 0.9]))
        for _ in range(170)
    ]
    # A chain of similar vectors leading away from the library, and many duplicates of a few vectors.
    for angle in np.arange(12) / 4:
        vectors.append(
            (centroids[0] * math.cos(angle) + centroids[11] * math.sin(angle)).tolist()
        )
    vectors += [sample_near(10, 0.3)] * 80 + [library[0][1]] * 10
    # Two dense clusters of near-duplicates, one of them with some less similar neighbours.
    vectors += [sample_near(9, 0.01) for _ in range(30)] + [
        sample_near(8, 1e-6) for _ in range(25)
    ]
    vectors += [[4 * value for value in vectors[0]], *invalid_vectors]
    plddts = [*MISSING_VALUES, 69.9, 70.0, 85.5, 93.0]
    domains = [
        (
            rng.choice(ORGANISMS),
            rng.choice(IDS[:8]),
            rng.choice(plddts),
            vector,
            _random_timestamp(rng),
        )
        for vector in vectors
    ]

    def with_ids(rows):
        ids = rng.sample(range(-5, len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    return with_ids(library), with_ids(domains)
