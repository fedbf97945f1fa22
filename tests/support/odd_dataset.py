"""A small synthetic dataset of edge cases, including many deliberately malformed rows."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from footfall.dashboard.trends import FEATURED_COMPANIES
from footfall.plans.ranges import DEFAULT_RANGE
from footfall.sources.access_log import FIELDS, HEADER
from footfall.sources.dataset import SCHEMAS
from tests.support.samples import make_arrow_table, at, joined, request

LEADER = FEATURED_COMPANIES[0]
TRACKED = [
    *FEATURED_COMPANIES[:3],
    *(f"{key:010}" for key in range(101, 125)),
    "12345678901",
]
UNTRACKED = [f"{key:010}" for key in range(201, 207)]
AGENT = TRACKED[5]

# Timestamps on both sides of hour, day and month boundaries, in a DST gap and a DST overlap,
# with unpadded components, and in outlier years.
EDGE_TIMES = [
    "2017-06-10 00:29:59",
    "2017-06-10 00:30:00",
    "2017-06-10 11:29:59",
    "2017-06-10 11:30:00",
    "2017-06-10 23:30:00",
    "2017-06-10 23:59:00",
    "2017-06-30 11:29:59",
    "2017-06-30 11:30:00",
    "2016-12-31 23:59:59",
    "2016-06-20 09:00:00",
    "2016-02-29 12:00:00",
    "2017-01-20 04:29:59",
    "2017-01-20 04:30:00",
    "2017-03-12 02:15:00",
    "2016-11-06 01:15:00",
    "2017-6-9 1:2:3",
    "1969-12-31 23:10:00",
    "2091-06-01 10:00:00",
]
EDGE_CASE_VALUES = {
    "ip": [None, "", " ", "10.0.0.ABC"],
    "date": [
        None,
        "",
        "2017-02-30",
        "17-06-05",
        "2017/06/05",
        " 2017-06-05",
        "2017-06",
    ],
    "time": [
        None,
        "",
        "24:00:00",
        "10:00:60",
        "10:00",
        "10:00:00 ",
        "10:00:00.5",
        "10:00:00Z",
    ],
    "cik": [
        None,
        "",
        "7300417",
        LEADER,
        "7300417.0-1",
        "7300417.00",
        "x",
        "12345678901.0",
    ],
    "accession": [None, "", LEADER, f" {LEADER}-17-1", f"-{LEADER}", "7300417-17-1"],
    "extention": [None, "a,b.htm", '"open.htm', "é.htm", "x" * 5000],
    "code": [None, "", "0.0", "404", "304.0", "2000", "200.00", " 200", "+20.0"],
    "size": [
        None,
        "",
        "-",
        "nan",
        "inf",
        "2.5e4",
        "-1.0",
        " 7 ",
        "1d",
        "0x10",
        "1e999",
    ],
    "idx": [None, "1"],
    "crawler": [None, "1"],
}


def write_edge_case_dataset(output_dir: Path) -> None:
    """Write every dataset table to `output_dir` as Parquet, with rows in random order."""
    rng = Random(7)
    tables = {
        "access_log": _access_log(rng),
        **_deliveries(rng),
        **_tracked_lists(),
        "name_lookup": list(enumerate(_name_lines())),
        "range_requests": _forms(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def _generate_sessions(
    rng: Random, start: str, num_days: int, num_sessions: int
) -> list[list]:
    """Generate request rows for sessions in which each visitor accesses only a few companies."""
    companies = [*TRACKED[:2], *TRACKED[3:], *UNTRACKED]
    rows = []
    for _ in range(num_sessions):
        visitor_id = rng.randrange(90)
        timestamp = at(start) + timedelta(seconds=rng.randrange(num_days * 86400))
        for _ in range(rng.randint(1, 6)):
            timestamp += timedelta(seconds=rng.choice([0, 1, 40, 600, 1800, 1801]))
            company_cik = rng.choice([LEADER, *companies[visitor_id % 8 :: 8]])
            filer_cik = AGENT if rng.random() < 0.1 else company_cik
            fields = {
                "accession": f"{filer_cik}-17-{rng.randrange(4):06}",
                "code": rng.choice(["200.0", "200.0", "301.0", "404.0", "503.0"]),
                "size": f"{rng.randrange(9000)}.0",
                "idx": rng.choice(["0.0", "1.0"]),
                "crawler": "1.0" if visitor_id < 5 else "0.0",
            }
            ip = f"10.0.{visitor_id}.ab{chr(ord('a') + visitor_id % 26)}"
            rows.append(request(str(timestamp), company_cik, ip, **fields))
    return rows


def _edge_case_requests() -> list[list]:
    rows = [
        request(time, cik, "10.9.9.edg") for time in EDGE_TIMES for cik in TRACKED[:2]
    ]
    for field, values in EDGE_CASE_VALUES.items():
        for index, value in enumerate(values):
            fields = {"ip": f"10.8.{index}.{field}", field: value}
            rows.append(request("2017-06-05 10:00:00", LEADER, **fields))
    return [*rows, list(FIELDS), [None] * len(FIELDS)]


def _access_log(rng: Random) -> list[tuple]:
    rows = _generate_sessions(rng, "2016-07-01", 304, 150) + _generate_sessions(
        rng, "2017-05-01", 61, 450
    )
    for day in range(1, 13):
        bot_rows = [
            request(f"2017-05-{day:02} 09:00:00", cik, "10.7.7.bot")
            for cik in TRACKED[3:]
        ]
        rows += bot_rows * 3
    for visitor_id in range(12):
        rows += [
            request("2017-06-12 14:00:00", cik, f"10.6.{visitor_id}.new")
            for cik in TRACKED[7:9]
        ]
    rows += [request("2017-06-11 08:00:00", LEADER, "10.5.5.hot")] * (len(rows) // 2)

    def choose_file_name(row: list) -> str:
        return f"log{at(row[1]) + timedelta(days=rng.choice([0] * 30 + [1, 25])):%Y%m%d}.csv"

    edge_case_files = ["log20170605.csv", "log20170231.csv", "notes.txt"]
    return [
        *((choose_file_name(row), *row) for row in rows),
        *((name, *row) for row in _edge_case_requests() for name in edge_case_files),
    ]


def _deliveries(rng: Random) -> dict[str, list[tuple]]:
    def make_lines(day: str) -> list[str]:
        return [joined(row) for row in _generate_sessions(rng, day, 1, 12)]

    july_lines = make_lines("2017-07-01")
    truncated = [joined(july_lines[0].split(",")[:count]) for count in (2, 8, 9, 14)]
    edge_cases = [
        "",
        "  ",
        "ip,date,time",
        july_lines[0] + july_lines[1],
        *truncated,
        *map(joined, _edge_case_requests()),
    ]
    files = {
        4: ("log20170701.csv", "2017-07-02 01:00", [HEADER, *july_lines[:5]]),
        2: (
            "log20170701.csv",
            "2017-07-03 01:00",
            [HEADER, *july_lines, *july_lines[:3]],
        ),
        5: (
            "log20170702.csv",
            "2017-07-03 01:00",
            [*make_lines("2017-07-02"), *edge_cases],
        ),
        6: (
            "log20170612.csv",
            "2017-07-04 01:00",
            [f"{HEADER},ip", *make_lines("2017-06-12")],
        ),
        7: (
            "log20170612.csv",
            "2017-07-04 01:00",
            [HEADER.title(), *make_lines("2017-06-12")],
        ),
        8: ("log20170611.csv", "2017-07-05 01:00", []),
        9: (
            "LOG20170703.csv",
            "2017-07-05 02:00",
            [joined(reversed(FIELDS)), *july_lines],
        ),
        10: (
            "log20170703.csv.tmp",
            "2017-07-05 03:00",
            [HEADER.replace("zone", "cik"), *july_lines],
        ),
    }
    line_rows = [
        (file_id, 10 * index, line)
        for file_id, (_, _, lines) in files.items()
        for index, line in enumerate(lines)
    ]
    return {
        "log_files": [
            (file_id, name, at(time)) for file_id, (name, time, _) in files.items()
        ],
        "log_lines": [*line_rows, (3, 1, july_lines[0])],
    }


def _tracked_lists() -> dict[str, list[tuple]]:
    def make_row(cik: str) -> tuple:
        return (
            cik.lstrip("0"),
            f"T{cik[-3:]}",
            f"Firm {cik[-3:]}",
            "NYSE",
            f"28{int(cik) % 3}4",
        )

    edge_cases = [
        (None, "NONE", "No Key"),
        ("  ", "BLNK", "Blank Key"),
        ("n/a", None, " Letters "),
        (f" {LEADER} ", " LEAD ", 'Société "Première", S.A.', " nyse ", None),
        (TRACKED[4], None, "  ", "", ""),
    ]
    current = [*map(make_row, TRACKED), *edge_cases]
    revised = [
        *map(make_row, [*TRACKED[:-6], *UNTRACKED[:2]]),
        *edge_cases[:4],
        (TRACKED[3], "t101"),
    ]
    return {
        "tracked_companies": [(index, *row) for index, row in enumerate(current)],
        "tracked_revision": [(index, *row) for index, row in enumerate(revised)],
    }


def _name_lines() -> list[str]:
    malformed = [
        "",
        "NO KEY",
        "EMPTY KEY::",
        "LETTERS:12x:",
        f"TWO COLONS:{TRACKED[1]}::",
    ]
    edge_cases = [
        f' CAFÉ: "ONE", TWO :{LEADER}:',
        f"#HASH: {TRACKED[3]} ",
        f":{TRACKED[4]}:",
        f":{UNTRACKED[0]}:",
        "UNPADDED:101:",
        f"RATIO 1:2:{TRACKED[6]}:",
    ]
    valid = [
        f"FIRM {cik[-3:]}:{cik}:" for cik in [LEADER, *TRACKED[2:], *UNTRACKED[:4]]
    ]
    alias_chain = [
        f"FORMER {i}:{cik}:" for i in range(10, 15) for cik in TRACKED[i : i + 2]
    ]
    return [*malformed, *edge_cases, *valid, *alias_chain, *alias_chain]


def _forms() -> list[tuple]:
    ranges = [
        *[DEFAULT_RANGE] * 4,
        "2017-06-05 08:00 - 2017-06-12 08:00",
        "2017-06-05 08:00 - 2017-06-12 08:01",
        "2017-06-12 14:00 - 2017-06-12 14:00",
        "2017-06-12 14:10 - 2017-06-12 14:50",
        "2017-03-12 02:00 - 2017-03-12 02:30",
        "2017-01-20 05:00 - 2017-04-10 17:00",
        "2016-12-31 12:00 - 2017-01-31 11:00",
        "1969-11-30 23:01 - 1970-02-01 00:00",
        "2015-01-01 00:00 - 2018-12-31 23:59",
        "2017-06-16 08:00 - 2017-06-03 08:00",
        "2017-02-30 08:00 - 2017-06-03 08:00",
        "2017-06-03 08:00 - 2017-06-16 24:00",
        "2017-6-3 08:00 - 2017-06-16 08:00",
        f"{DEFAULT_RANGE}\n",
        "",
        None,
    ]
    cik_selections = [
        [LEADER, None, LEADER, TRACKED[7], "101", "unknown"],
        TRACKED,
        [],
        None,
    ]
    forms = ((date_range, ciks) for date_range in ranges for ciks in cik_selections)
    return [
        (request_id, at("2017-07-01"), *form) for request_id, form in enumerate(forms)
    ]
