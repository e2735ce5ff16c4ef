"""Generate a small dataset covering the edge cases that the schemas allow.

All data is synthetic and deliberately corrupted. Airports, flight numbers and departure times have
low cardinality, so ties, duplicate keys and boundary values occur frequently.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from skyledger.functions.csv_text import BYTE_ORDER_MARK
from skyledger.schema import (
    CAUSE_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    ROUTE_GROUP_KEY,
)
from tests.builders import HEADER, make_change, csv_line, make_record, write_dataset

UTC_OFFSETS = {"AAA": -300, "BBB": -480, "CCC": 330, "DDD": 0, "EEE": None}

_EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "nan",
        " NaN ",
        "+5",
        "-0.0",
        "007",
        " 12 ",
        "12.5",
        "0.005",
        "-2.675",
        "1.1",
    ),
    *(
        "N/A",
        "inf",
        "1e2",
        "1,204.0",
        "5.",
        ".5",
        "1234567890",
        "5\n",
        "\t5",
        "5d",
        "1;2",
        "-NaN",
        "- 5",
    ),
]
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "3/7/2021",
        "2021-02-30",
        "0000-01-01",
        "2023-01-05\n",
        " 2023-01-05",
        "2023-1-5",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "1969-12-31",
        "2020-02-29",
        "9999-12-31",
        "\N{FULLWIDTH DIGIT TWO}023-01-05",
    ),
]
_EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "NA",
        "aaa",
        " AAA",
        "ex ",
        'say "hi", twice',
        "back\\slash",
        "it's",
        "a\rb",
    ),
    *(
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{AIRPLANE DEPARTURE}",
        "x" * 5000,
    ),
]
_TEXT_COLUMNS = [*ROUTE_GROUP_KEY, "cancellation_code", "taxi_in"]


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> str:
    """Write all five tables to `data_dir`."""
    rng = random.Random(seed)
    records = _with_duplicates(rng, [_generate_record(rng) for _ in range(3500)])
    airports = [
        dict(
            airport_code=code,
            airport_name=code,
            city=f"{code}, ST" if offset else None,
            utc_offset_min=offset,
        )
        for code, offset in UTC_OFFSETS.items()
    ]
    return write_dataset(
        data_dir,
        flights_raw=[*records, dict.fromkeys(RAW_COLUMNS)],
        flight_changes=_generate_changes(rng, records),
        flight_csv_lines=_generate_csv_lines(rng),
        airports=airports,
        carriers=[
            {"airline_code": "EX", "airline": "Air EX"},
            {"airline_code": "WY", "airline": None},
        ],
    )


def _generate_record(rng: random.Random) -> dict:
    airline_code = rng.choice(["EX"] * 6 + ["WY"] * 3 + ["ZE", None])
    origin, dest = rng.choices([*UTC_OFFSETS, "FFF"], weights=[12, 8, 3, 2, 1, 1], k=2)
    day = rng.choice(
        [date(2022, 12, 20)] * 4 + [date(2022, 1, 1), date(2023, 8, 20)]
    ) + timedelta(rng.randrange(25))
    dep_delay = rng.choice([-10, 0, 0, 5, 14, 15, 30, 31, 45, 60, 180, 180])
    enroute_delay = rng.choice([-15, -1, 0, 0, 1, 15, rng.randrange(-20, 20)])
    cancelled = rng.random() < 0.12 or dest == "FFF"
    dep_hhmm = rng.randrange(24) * 100 + rng.choice([0, 15, 30, 31])
    fields = {
        "fl_date": day,
        "airline": f"Air {airline_code}",
        "airline_code": airline_code,
        "fl_number": rng.choice([1, 1, 2, 3]),
        "origin": origin,
        "origin_city": f"{origin}, ST",
        "dest": dest,
        "dest_city": f"{dest}, ST",
        "crs_dep_time": rng.choice(
            [0, 30, 2330, 2400, 2575, 860, -5, *[dep_hhmm] * 20]
        ),
        "dep_delay": float(dep_delay),
        "arr_delay": (
            "NaN"
            if cancelled
            else float(dep_delay + enroute_delay + 9000 * (rng.random() < 0.003))
        ),
        "crs_elapsed_time": rng.choice([60.0] * 12 + [75.0, 59.5, 0.0, -3.5]),
        "elapsed_time": 60.0 + enroute_delay,
        "cancelled": 1.0 if cancelled else rng.choice([0.0] * 40 + [2.0, 0.5]),
        "cancellation_code": (
            rng.choice(["A", "B", "C", "D", "a", None]) if cancelled else None
        ),
        "diverted": float(rng.random() < 0.03),
    }
    if dep_delay >= 15 and rng.random() < 0.8:
        fields |= {
            name: rng.choice([0.0, 0.0, 15.0, float(dep_delay), None])
            for name in CAUSE_COLUMNS
        }
    return _corrupt_record(rng, make_record(**fields))


def _corrupt_record(rng: random.Random, row: dict) -> dict:
    corruptions = [
        (0.3, NUMERIC_COLUMNS, _EDGE_CASE_NUMBERS),
        (0.04, ["fl_date"], _EDGE_CASE_DATES),
        (0.1, _TEXT_COLUMNS, _EDGE_CASE_STRINGS),
    ]
    for probability, columns, values in corruptions:
        while rng.random() < probability:
            row = row | {rng.choice(columns): rng.choice(values)}
    return row


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    variations = [
        {},
        {},
        {"taxi_out": "9"},
        {"distance": "300"},
        {"arr_delay": "7.0"},
        {"dest_city": None},
    ]
    return records + [
        row | rng.choice(variations)
        for row in rng.choices(records[:200], k=len(records) // 10)
    ]


def _generate_changes(rng: random.Random, records: list[dict]) -> list[dict]:
    flights = rng.sample(records, 150) + [_generate_record(rng) for _ in range(100)]
    variations = [
        {},
        {},
        {"arr_delay": "20"},
        {"airline": "Renamed"},
        {"cancelled": "1", "cancellation_code": "B"},
    ]
    changes = []
    for id_offset in rng.sample(range(900), 900):
        hour = rng.choice([0, 700]) + rng.randrange(48) + rng.choice([0, 0, 0.5, 1e-6])
        lag_hours = rng.choice([0, 0.25, 24, 24.001, -1, 480])
        fields = rng.choice(
            [flights[0], rng.choice(flights), rng.choice(flights)]
        ) | rng.choice(variations)
        changes.append(
            make_change(
                2**40 + id_offset, hour, rng.random() < 0.15, lag_hours, **fields
            )
        )
    return changes + rng.choices(changes, k=90)


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def make_lines(
        count: int, columns: tuple[str, ...] = RAW_COLUMNS, quote_all: bool = False
    ) -> list[str]:
        rows = _with_duplicates(rng, [_generate_record(rng) for _ in range(count)])
        lines = [
            csv_line([row.get(name, "G7") for name in columns], quote_all)
            for row in rows
        ]
        return [part for line in lines for part in line.split("\n")]

    def make_schema_drift_file(*columns: str) -> list[str]:
        return [",".join(columns), *make_lines(20, columns), "2022-12-24,short"]

    truncated = ["2022-12-24,short", '2022-12-24,"cut, off', '2022-12-24,"']
    malformed = ["", "   ", "\t", *truncated, HEADER, HEADER, "12 rows exported"]
    baseline = [HEADER, *make_lines(40)]
    files = {
        "main.csv": [
            HEADER,
            *make_lines(600),
            *malformed,
            *[f"{line},surplus" for line in make_lines(5)],
            HEADER.lower(),
        ],
        "windows.csv": [
            f"{line}\r"
            for line in [BYTE_ORDER_MARK + HEADER, *make_lines(60), *malformed]
        ],
        "all quoted+50%.csv": [
            csv_line(RAW_COLUMNS, quote_all=True),
            *make_lines(40, quote_all=True),
        ],
        "_first.csv": baseline,
        "../again:\N{LATIN SMALL LETTER E WITH ACUTE}.csv": baseline,
        "reordered.csv": [HEADER, *reversed(baseline[1:])],
        "header_only.csv": [HEADER],
        "blank_first.csv": ["", *baseline],
        "headless.csv": make_lines(5),
        "swapped.csv": make_schema_drift_file(*reversed(RAW_COLUMNS)),
        "wider.csv": make_schema_drift_file("gate", *RAW_COLUMNS, "gate"),
        "narrower.csv": make_schema_drift_file("fl_date", "airline", "dest", "origin"),
        "no_dest.csv": make_schema_drift_file("fl_date", "airline", "origin"),
        "named_twice.csv": make_schema_drift_file(*RAW_COLUMNS, "distance"),
    }
    lines = []
    for name, texts in files.items():
        line_numbers = sorted(rng.sample(range(1, 5000), len(texts)))
        lines += [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, text in zip(line_numbers, texts)
        ]
    rng.shuffle(lines)
    return lines
