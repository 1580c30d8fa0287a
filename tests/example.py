"""A synthetic raw dataset small enough to verify by hand. People and companies are fictional."""

from pathlib import Path

from grantloom.jobs.ingest import RAW_FILES
from grantloom.model import RAW_COLUMNS

DELIVERY = {
    "raw_patent": [
        "P1|utility|2015-03-01| Widget ",
        "P2|design|2018-07-04|",
        "P3|utility|2019-01-15|Gear",
        "P4||2019-02-30|Bolt",
        " P5 |plant|2019-11-05|Rose",
        "P1|utility|2020-01-01|Copy",
        "|utility|2018-01-01|Keyless",
    ],
    "raw_abstract": ["P1| First ", "P5|Unmatched"],
    "raw_inventor": [
        "P1|I1|Ada|Lee|L1",
        "P1|I2||Mori|L2",
        "P2|I1|Ada|Lee|L2",
        "P3|I1|Ada|Lee|L1",
        "P3|I3|||L4",
        "P4|I4|Ada|Lee|L3",
        "P1|I1|Ada|Lee|L1",
    ],
    "raw_location": ["L1|us", "L2|JP", "L3| ", "L1|DE", "L4|NA"],
    "raw_assignee": [
        "P1|O1|Acme|||2",
        "P1|O2||Bø|Ng|4",
        "P2|O3|Acme|||2",
        "P3|O1|Acme|||2",
        "P5|O4||||",
    ],
    "raw_cpc": [
        "P1|A|A01|A01B|additional",
        "P1|G|G01|G01B|Inventional",
        "P1|H|H01|H01B|inventional",
        "P2|G|G01|G01B|inventional",
        "P3|G|G01|G01C|inventional",
        "P4||||inventional",
        "P5|Z|Z01|Z01B|inventional",
        "P9|H|H01|H01B|inventional",
    ],
}


def write_delivery(output_dir: Path, **overrides: list[str]) -> str:
    """Write the dataset as TSV files, replacing the records of any table in ``overrides``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, records in (DELIVERY | overrides).items():
        lines = ["|".join(RAW_COLUMNS[table]), *records]
        text = "".join(f"{line}\n" for line in lines).replace("|", "\t")
        (output_dir / RAW_FILES[table]).write_text(text, encoding="utf-8")
    return str(output_dir)
