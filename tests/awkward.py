"""Build a test warehouse of edge cases. All names, values and malformed lines are synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from casemart import schemas
from tests.builders import (
    HEADER,
    INF,
    NAN,
    calendar_day,
    make_fact,
    make_csv_line,
    make_region,
    make_report,
    write_parquet_file,
)

_STAR_DAYS = [date(2025, 2, 26) + timedelta(days) for days in range(30) if days != 11]
_PROVINCES = [
    None,
    None,
    "North",
    " north\t",
    "unknown",
    " N/A",
    "null",
    "",
    "d'ab-cd 7e",
    "ÎLE",
]
_COUNTRIES = ["Arland", "ARLAND\xa0", "Ulvarin Union", "", "зета", "\U0001d538x", "￮x"]

_VALID_LINES = [
    make_csv_line(),
    make_csv_line(),
    make_csv_line(
        confirmed="17.0", deaths=" 2.5 ", recovered="+1e1", active="-.4", fips="1.005"
    ),
    make_csv_line(
        confirmed="2147483647.4",
        deaths="0e9",
        lat="1e-400",
        long_="5.",
        fips="-99999999.994",
    ),
    make_csv_line(
        province_state='"a, ""b"" \\"', admin2='""""', combined_key=" padded\t"
    ),
    make_csv_line(
        province_state="NA", admin2='"None"', lat="NaN", last_update='"#N/A"'
    ),
    make_csv_line(
        province_state=" NA",
        admin2="\U0001d538" * 255,
        last_update="2024-02-29T23:59:59",
    ),
    ",,Short,Arland",
    ",",
    '""',
    " \t ",
    "",
]
_MALFORMED_LINES = [
    make_csv_line(admin2='"cut'),
    make_csv_line(admin2='a"b'),
    make_csv_line(admin2=' "x"'),
    make_csv_line() + ",",
]
_INVALID_VALUE_LINES = [
    make_csv_line(confirmed="many", fips="x"),
    make_csv_line(confirmed='"1,204"'),
    make_csv_line(confirmed="2147483647.5"),
    make_csv_line(deaths=" "),
    make_csv_line(deaths="٣"),
    make_csv_line(fips="99999999.995"),
    make_csv_line(lat="1e400"),
    make_csv_line(lat="inf"),
    make_csv_line(long_="1.5d"),
    make_csv_line(last_update="2025-02-29 00:00:00"),
    make_csv_line(last_update="2025-03-01 24:00:00"),
    make_csv_line(last_update="2025-03-01"),
    make_csv_line(admin2="x" * 256),
    HEADER,
]
_DELIVERIES = [
    ("03-26-2025.csv", HEADER, [make_csv_line(), make_csv_line(confirmed=1), " "]),
    ("03-26-2025.csv", HEADER, _VALID_LINES),
    ("03-01-2025.csv", HEADER, [make_csv_line(country_region="new land")]),
    ("03-02-2025.csv", '" Deaths ",COUNTRY_REGION\xa0', ["1,Arland", "2"]),
    (
        "03-03-2025.csv",
        HEADER,
        [make_csv_line(), make_csv_line(province_state="p" * 201)],
    ),
    (
        "03-04-2025.csv",
        "Admin2,Country_Region",
        ["a,b", "Admin2,Country_Region", "#c,d", "\x1a"],
    ),
    (
        "03-27-2025.csv",
        HEADER,
        [make_csv_line(), *_MALFORMED_LINES, *_INVALID_VALUE_LINES],
    ),
    ("03-28-2025.csv", HEADER, _INVALID_VALUE_LINES),
    ("03-30-2025.csv", None, [make_csv_line()]),
    ("03-31-2025.csv", " \t", [make_csv_line()]),
    ("04-01-2025.csv", HEADER, [" "]),
    ("04-02-2025.csv", HEADER + ",Tests", [make_csv_line()]),
    ("04-03-2025.csv", "Deaths, deaths", ["1,1"]),
    ("04-04-2025.csv", '"Deaths', ["1"]),
    *(
        (name, HEADER, [make_csv_line()])
        for name in (
            "02-30-2025.csv",
            "01-01-0000.csv",
            "03-05-2025.csv\n",
            "../up.csv",
            "",
            "",
        )
    ),
    *(
        (name, HEADER, [])
        for name in ("13_1_2025.txt", "2025-2-3", "20250230.csv", "2-29-24.x")
    ),
]


def write_edge_case_warehouse(folder: Path) -> str:
    rng = random.Random(7)
    _write_deliveries(folder, [*_DELIVERIES, *_generate_fuzzed_deliveries()])
    _write_reports(folder, rng)
    _write_star(folder, rng)
    _write_staged(folder, rng)
    return str(folder)


def _generate_fuzzed_deliveries() -> list[tuple]:
    """Generate one file of random lines and one of random, correctly quoted fields."""
    rng = random.Random(11)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        " ",
        "\t",
        "1",
        "-",
        ".",
        "e",
        "5",
        "NA",
        "\\",
        "é",
        "#",
        "'",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(600)]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    return [
        ("03-10-2025.csv", "Deaths,Lat,Admin2,FIPS", texts),
        (
            "03-11-2025.csv",
            "Admin2,Combined_Key",
            list(map(",".join, itertools.pairwise(quoted))),
        ),
    ]


def _write_deliveries(folder: Path, deliveries: list[tuple]) -> None:
    files = []
    lines = []
    line_ids = itertools.count(1, 3)
    for file_id, (name, header, texts) in enumerate(
        [*deliveries, (None, None, [make_csv_line()])]
    ):
        if name is not None:
            metadata = {
                "arrived_at": datetime(2025, 3, 27, 23, 59),
                "header_line": header,
            }
            files.append({"file_id": file_id, "file_name": name, **metadata})
        lines += [
            {"line_id": next(line_ids), "file_id": file_id, "line_text": t}
            for t in texts
        ]
    write_parquet_file(folder, schemas.LANDING_FILES, files)
    write_parquet_file(folder, schemas.LANDING_LINES, reversed(lines))


def _write_reports(folder: Path, rng: random.Random) -> None:
    def fuzz(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    days = [
        date(2024, 12, 30),
        date(2025, 3, 25),
        date(2025, 3, 26),
        date(2025, 3, 29),
        None,
    ]
    bronze = [
        make_report(
            ingested_at=rng.choice(days),
            province_state=rng.choice(_PROVINCES),
            country_region=fuzz(rng.choice(_COUNTRIES), None),
            combined_key=fuzz(f"place {location_id}", None, ""),
            fips=fuzz(None, Decimal(location_id // 2)),
            lat=fuzz(location_id * 0.3, None, NAN, 0.0, -0.0, 91.0),
            long_=fuzz([179.9, -179.9, 20.0][location_id % 3], None, NAN, 0.0),
            last_update=fuzz(datetime(2025, 3, 25, rng.randrange(2)), None),
            confirmed=fuzz(rng.randrange(90, 110), None, -1, 0, 2**31 - 1),
            deaths=fuzz(4, None, -2, 2**31 - 1),
            recovered=fuzz(70, None, -3, 2**31 - 1),
            active=fuzz(26, None, -(2**31)),
            incident_rate=fuzz(rng.choice([12.5, 5000.0]), None, NAN, INF, -1.0, -0.0),
            case_fatality_ratio=fuzz(4.0, None, NAN, -INF, -4.0),
        )
        for location_id in rng.choices(range(40), k=300)
    ]
    bronze += [make_report(ingested_at=date(2025, 3, 24), deaths=None)]
    bronze += [
        make_report(ingested_at=date(2025, 3, 23), province_state="q" * n)
        for n in (5, 201)
    ]
    write_parquet_file(folder, schemas.BRONZE, bronze + bronze[:40])

    silver = [
        make_report(
            ingested_at=rng.choice(
                [date(2024, 12, 31), date(2025, 3, 24), date(2025, 3, 26)]
            ),
            province_state=rng.choice([None, "None", "Null", "", "North", "r" * 200]),
            country_region=rng.choice(["Arland", "Arland ", "", "Зета"]),
            confirmed=rng.randrange(5),
            incident_rate=fuzz(rng.random(), NAN, INF),
        )
        for _ in range(120)
    ]
    silver += [
        make_report(
            ingested_at=date(2025, 3, 1), country_region="c" * 201, incident_rate=NAN
        )
    ]
    write_parquet_file(folder, schemas.SILVER, silver)


def _write_star(folder: Path, rng: random.Random) -> None:
    regions = [
        make_region("k2", "Arland"),
        make_region("k1", "Arland"),
        make_region("k3", "Arland", "None"),
        make_region("", "", ""),
        make_region("u1", "Ulvarin Union"),
        make_region("u2", "Ulvarin Union", "North"),
        make_region("idle", "Idle"),
        make_region("u2 ", "Ulvarin Union", "North "),
    ]
    facts = []
    for key in ("k1", "k2", "k3", "", "u1", "u2", "stray", None):
        total = 0
        for day in _STAR_DAYS[rng.randrange(4) : -1]:
            total += 0 if key == "" else rng.choice([3, 4, 5, 5, 6, 6, 40, -7])
            if rng.random() < 0.9:
                measures = {
                    "confirmed": total,
                    "deaths": total // 9,
                    "active": rng.randrange(3),
                    "incident_rate": rng.choice([1.005, 2.675, 0.0, NAN, INF, 33.0]),
                    "case_fatality_ratio": rng.choice([0.01005, -0.12345, NAN, -INF]),
                }
                row = make_fact(
                    region_key=key, date_key=int(f"{day:%Y%m%d}"), **measures
                )
                facts += [row] * rng.choice([1] * 12 + [2])
    facts += [make_fact(date_key=20250309), make_fact(date_key=99999999)]
    write_parquet_file(folder, schemas.REGION_DIM, regions)
    write_parquet_file(folder, schemas.DATE_DIM, map(calendar_day, _STAR_DAYS))
    write_parquet_file(folder, schemas.FACTS, facts)


def _write_staged(folder: Path, rng: random.Random) -> None:
    regions = [
        make_region("x1", "Arland"),
        make_region("x1", "Arland"),
        make_region("k1", "Elsewhere"),
        make_region("n2", "New"),
        make_region("n1", "New"),
        make_region("two", "New"),
        make_region("two", None),
        make_region(None, "New", "None"),
        make_region(None, None),
        make_region("y" * 101, "Other"),
        make_region("z", "Other", "p" * 201),
    ]
    facts = [
        make_fact(
            region_key=rng.choice(["k1", "k1", "idle", "", "stray", None]),
            date_key=rng.choice([20250325, 20250325, 20250327, 20250309, 7, None]),
            staged_at=rng.choice([datetime(2025, 4, 1), datetime(2025, 4, 2), None]),
            confirmed=rng.choice([1, 2, 3, -4, None]),
            incident_rate=rng.choice([1.0, 2.0, INF, NAN]),
        )
        for _ in range(200)
    ]
    write_parquet_file(folder, schemas.STAGED_REGIONS, regions)
    write_parquet_file(folder, schemas.STAGED_FACTS, facts)
