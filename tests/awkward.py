"""Generate small random tables with unique keys and otherwise dirty, edge-case data.

All names, text and corrupted bytes are synthetic test data.
"""

import random
from datetime import date

TEXTS = [
    None,
    "",
    " ",
    "\N{IDEOGRAPHIC SPACE}\t",
    "Unknown",
    "UNKNOWN",
    "None",
    " NA ",
    "Acme",
    "ACME",
    " Acme\N{NO-BREAK SPACE}",
    'A "quoted", drone\\',
    "Battery-driven\nsensor\r\nand\ttab",
    "batteries 3battery neural_net",
    "\N{MATHEMATICAL BOLD CAPITAL A}wireless \N{GRINNING FACE}drone",
    "#note",
    '\0"',
    "Żółć 電池",
]
COUNTRIES = [
    None,
    "",
    "Unknown",
    "UNKNOWN",
    "NA",
    "us",
    " jp ",
    " ",
    "Other",
    "FR",
    "KR",
    "CN",
]
COUNTRIES += ["US"] * 5 + ["JP"] * 4 + ["DE"] * 2
TYPES = [
    None,
    "",
    "utility",
    "UTILITY",
    "defensive publication",
    "re-issue 2b",
    " plant",
    "n/a",
]
YEARS = [
    None,
    1907,
    1975,
    1976,
    1977,
    1990,
    1995,
    2025,
    2026,
    *range(2009, 2025),
    2016,
    2017,
]
BAD_DATES = [
    None,
    "",
    "2019-02-30",
    " 2019-01-01",
    "2019-01-01\n",
    "1677-09-21",
    "2262-04-12",
]
ODD_DATES = [
    "2016-2-9",
    "1677-09-22",
    "2262-04-11",
    "2016-08",
    "20120904",
    "2019-01-01T00",
]
SECTIONS = [None, "", "g", "Z", "(none)", *"ABCDEFGHY", *"GGGHH"]
CLASS_TYPES = [None, "additional", " inventional", "INVENTIONAL", *["inventional"] * 4]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, with one hot key each for patents, inventors and companies."""
    rng = random.Random(seed)
    pick = rng.choice
    patents = [
        "",
        "NA",
        "\N{FULLWIDTH DIGIT ONE}",
        "\N{GRINNING FACE}",
        *map(str, range(60, 150)),
    ]
    inventors = ["", " i1", "null", *(f"i{n}" for n in range(60))]
    companies = ["", "c1 ", "N/A", *(f"c{n}" for n in range(35))]
    locations = ["", *(f"l{n}" for n in range(25))]

    def sample_key(keys: list[str]) -> str | None:
        return pick([keys[-1], pick([None, "", "orphan"]), *rng.choices(keys, k=6)])

    def sample_raw_id() -> str | None:
        clean_id = str(rng.randrange(120, 170))
        return pick(
            [clean_id] * 6
            + ["149", f" {clean_id}\t", pick([None, "", " ", " NA ", "nan"])]
        )

    def sample_raw_date() -> str | None:
        valid_date = f"{pick(YEARS) or 2000}-0{rng.randint(1, 2)}-0{rng.randint(1, 9)}"
        return pick([valid_date] * 4 + [pick(BAD_DATES), pick(ODD_DATES)])

    def make_rows(count: int, *fields) -> list[tuple]:
        row_ids = rng.sample(
            [*range(1, 2 * count), *range(2**33, 2**33 + count)], count
        )
        return [
            (row_id, *(f() if callable(f) else pick(f) for f in fields))
            for row_id in row_ids
        ]

    def sample_patent_id() -> str | None:
        return pick([sample_key(patents)] * 3 + [sample_raw_id()])

    dates = [None, date(2019, 1, 1), date(1907, 5, 14)]
    subclasses = [None, "", "G01A", "G01B", "G02A", "H01A", "H01B", "h01b"]
    return {
        "raw_patent": make_rows(120, sample_raw_id, TYPES, sample_raw_date, TEXTS),
        "raw_abstract": make_rows(80, sample_raw_id, TEXTS),
        "raw_inventor": make_rows(
            150,
            sample_raw_id,
            lambda: sample_key(inventors),
            TEXTS,
            TEXTS,
            lambda: sample_key(locations),
        ),
        "raw_location": make_rows(60, [None, *locations], COUNTRIES),
        "raw_assignee": make_rows(
            90,
            sample_raw_id,
            lambda: sample_key(companies),
            TEXTS,
            TEXTS,
            TEXTS,
            [None, "2"],
        ),
        "raw_cpc": make_rows(
            400,
            sample_patent_id,
            SECTIONS,
            [None, "G01", "H01"],
            subclasses,
            CLASS_TYPES,
        ),
        "patent_file_lines": _file_lines(rng),
        "patents": [
            (p, pick(TEXTS), pick(TEXTS), pick(dates), pick(YEARS), pick(TYPES))
            for p in patents
        ],
        "inventors": [(i, pick(TEXTS), pick(COUNTRIES)) for i in inventors],
        "companies": [(c, pick([pick(TEXTS), f"Firm {c}"])) for c in companies],
        "relationships": make_rows(
            500,
            lambda: sample_key(patents) or "",
            lambda: sample_key(inventors),
            lambda: sample_key(companies),
        ),
    }


def _file_lines(rng: random.Random) -> list[tuple]:
    headers = {
        "plain.tsv": b"patent_id\tpatent_type\tpatent_date\tpatent_title",
        "mixed.tsv": b'"a\tb"\t"patent_title"\tpatent_id\tpatent_date\tpatent_id\tpatent_type',
        "lacking.tsv": b"patent_id\tPatent_Type\t patent_date\tpatent_title\t\xff",
        "": b"patent_type\tpatent_id\tpatent_title\tpatent_date\t",
    }
    fields = [
        b"",
        b'""',
        b" x ",
        b"NA",
        b'"null"',
        b'"a\t""b""\r\nc"',
        b"a\\",
        b"lam\xe9",
        b'""""',
    ]
    fields += [b"\xed\xa0\x80", b"\xe2\x80", "電".encode(), b'3/4" pipe', b'"\t"']
    lines = [("blank.tsv", b""), ("mixed.tsv", b""), ("bare.tsv", headers["plain.tsv"])]
    lines += headers.items()
    for _ in range(200):
        record = b"\t".join(rng.choices(fields, k=rng.randint(0, 7)))
        lines.append((rng.choice(list(headers)), record))
    rows = [(index**5, *line) for index, line in enumerate(lines)]
    rng.shuffle(rows)
    return rows
