"""A small dataset of edge cases. All data is synthetic, including the corrupted CSV lines.

Codes have low cardinality, so groups meet every size threshold and ties occur. A third of the flights
share one flight key. Durations are multiples of half a minute, so their floating-point sums are exact.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from skytally.functions.labels import DELAY_CAUSES
from skytally.sources.csv_format import HEADER
from skytally.sources.dataset import TABLE_SCHEMAS, table_path
from skytally.sources.schemas import FLIGHT_KEY
from tests.rows import (
    make_archive_rows,
    make_correction,
    make_csv_line,
    make_flight,
    route_request,
    write_parquet,
)

AIRPORTS = (
    ["QAV"] * 6
    + ["XLO"] * 5
    + ["BBB"] * 3
    + ["CCC"] * 2
    + ["qav", "QAV ", "ÄÖÜ", "", None]
)
CARRIERS = ["QV"] * 4 + ["XT"] * 4 + ["ZK"] * 3 + ["NO"] * 3 + ["qv", "XT ", None]
CARRIER_WITHOUT_ARRIVALS = "NO"
YEARS = [2008, 2009, 2011, 2012, 2013, 2016, 2017, 2018, 2019]

EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    "connection lost " * 2000,
    "," * 30_000,
    make_csv_line()[:-1],
    make_csv_line() + ",resent",
    make_csv_line(origin='"Q,V"', cancellation_code='"say ""B"""'),
    make_csv_line(fl_date='"2013-02-03"', arr_delay='"7.5"'),
    make_csv_line(origin=" qav ", dest="ÄÖÜ"),
    *(
        make_csv_line(fl_date=text)
        for text in [
            "2013-02-30",
            "2013-6-1",
            "01/06/2013",
            "2013-06-01 09:00",
            "2012-02-29",
        ]
    ),
    *(
        make_csv_line(op_carrier_fl_num=text)
        for text in ["2147483647", "2147483648", "12X", "12.0", "-3"]
    ),
    *(
        make_csv_line(arr_delay=text)
        for text in ["NaN", "Inf", "-Inf", "1e999", "1e2", "12 min", "−4.0", "-4"]
    ),
    make_csv_line(fl_date="never", taxi_out="n/a", distance="far"),
    make_csv_line(taxi_out="n/a", distance="far"),
]


def generate_edge_case_flight(rng: random.Random) -> dict:
    year = rng.choice(YEARS)
    carrier = rng.choice(CARRIERS)
    has_arrivals = carrier != CARRIER_WITHOUT_ARRIVALS and (carrier, year) != (
        "ZK",
        2012,
    )
    return make_flight(
        year,
        fl_date=rng.choice(
            [date(year, 1, 1) + timedelta(rng.randint(-4, 36))] * 30 + [None]
        ),
        op_carrier=carrier,
        op_carrier_fl_num=rng.choice([1, 2, 3] * 10 + [None]),
        origin=rng.choice(AIRPORTS),
        dest=rng.choice([*AIRPORTS, "END"]),
        crs_dep_time=rng.choice(
            [
                0.0,
                59.0,
                60.0,
                905.0,
                905.5,
                1830.0,
                2359.0,
                2400.0,
                2401.0,
                -5.0,
                1e12,
                None,
            ]
        ),
        dep_delay=rng.choice([-5.0, 0.0, 12.5, 90.0, None]),
        taxi_out=(
            None if year == 2011 else rng.choice([-2.0, 0.0, 8.0, 15.5, 40.0, None])
        ),
        taxi_in=rng.choice([3.0, 9.0, None]),
        arr_delay=(
            rng.choice([-60.0, -30.0, -30.0, 0.0, 14.5, 15.0, 16.0, 80.0, None])
            if has_arrivals
            else None
        ),
        cancelled=rng.choice([0.0] * 8 + [1.0, 1.0, 2.0, None]),
        cancellation_code=rng.choice(
            [None, None, "A", "B", "C", "D", "b", "", "remark " * 300]
        ),
        diverted=rng.choice([0.0] * 8 + [1.0, None]),
        distance=rng.choice([499.0, 500.0, 1499.0, 1500.0, None]),
        **{
            cause: None if year == 2009 else rng.choice([0.0, 0.0, 3.0, 16.0, None])
            for cause in DELAY_CAUSES
        },
    )


def generate_edge_case_durations(rng: random.Random) -> dict:
    minutes = [-10.0, 0.0, 55.0, 60.0, 60.5, 75.0, 90.0, 120.0, None]
    return {
        "crs_elapsed_time": rng.choice(minutes),
        "actual_elapsed_time": rng.choice(minutes),
    }


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    duration_rng = random.Random(8)
    hot_key = {name: make_flight(2012)[name] for name in FLIGHT_KEY}
    random_flights = [
        generate_edge_case_flight(rng) | generate_edge_case_durations(duration_rng)
        for _ in range(6000)
    ]
    flights = (
        random_flights
        + random_flights[:200]
        + [
            generate_edge_case_flight(rng)
            | generate_edge_case_durations(duration_rng)
            | hot_key
            for _ in range(3100)
        ]
    )
    rng.shuffle(flights)

    flights_2012 = [row for row in flights if row["year"] == 2012]
    reloads = [
        *(row | {"revision": 1, "arr_delay": 1.0} for row in flights_2012[:50]),
        *(row | {"revision": 3} for row in flights_2012[20:] + flights_2012[-10:]),
        *(
            generate_edge_case_flight(rng) | {"revision": revision, "year": year}
            for year, revision in [(2012, 3), (2020, 1)] * 30
        ),
    ]
    existing_keys = [{name: row[name] for name in FLIGHT_KEY} for row in flights[:150]]
    corrections = [
        make_correction(
            correction_id,
            rng.randint(0, 2),
            rng.random() < 0.3,
            **generate_edge_case_flight(rng) | key,
        )
        for correction_id, key in enumerate(existing_keys * 2 + [{}] * 50)
    ]
    requests = [
        route_request(
            request_id,
            rng.randint(-2000, 600),
            origin=rng.choice(
                ["QAV", " qav ", "Xlo", "äöü", "", "pasted " * 200, None]
            ),
            dest=rng.choice(["XLO", "xlo  ", "QAV", "BBB", "NOWHERE", None]),
            year_from=rng.choice([None, 1990, 2012, 2018]),
            year_to=rng.choice([None, 2012, 2016, 2100]),
            min_flights=rng.choice([None, 0, 10, 1000]),
            **{
                weight: rng.choice([None, 0.0, 0.0, 1.5])
                for weight in ["w_delay", "w_cancel", "w_avg"]
            },
        )
        for request_id in range(400)
    ]
    lines = [
        *make_archive_rows(
            "a/2013.csv",
            HEADER,
            *EDGE_CASE_LINES,
            *(make_csv_line(**row) for row in flights[:300]),
        ),
        *make_archive_rows(
            "b c/ü+%41/2013.csv", *(make_csv_line(**row) for row in flights[300:400])
        ),
        *make_archive_rows("../2014.csv", "", HEADER, make_csv_line()),
        *make_archive_rows("2015.csv", HEADER.lower()) * 2,
        *make_archive_rows("long/" * 300 + "2017.csv", HEADER, make_csv_line()),
        *make_archive_rows("a/2016.csv", HEADER, make_csv_line(), make_csv_line())[1:],
        *(
            line
            for invalid_path in ["a/2013.csv.tmp", "a/12013.csv", "2013.csv/notes"]
            for line in make_archive_rows(invalid_path, "", "x")
        ),
    ]
    return {
        "flights": flights,
        "flight_reloads": reloads,
        "flight_corrections": corrections + corrections[:20],
        "route_requests": requests + requests[:1] * 200,
        "flight_csv_lines": rng.sample(lines, len(lines)),
        "carriers": [
            {"op_carrier": "QV", "carrier_name": "Quiver, Société Aérienne"},
            {"op_carrier": "ZK", "carrier_name": "100% Zephyr"},
            {"op_carrier": "GR", "carrier_name": "Grounded"},
        ],
    }


def write(output_dir: Path) -> str:
    for name, rows in generate_tables().items():
        write_parquet(
            Path(table_path(str(output_dir), name)), rows, TABLE_SCHEMAS[name]
        )
    return str(output_dir)
