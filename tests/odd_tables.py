"""Small edge-case test tables. All data is synthetic, and much of it is deliberately malformed."""

import datetime as dt
import json
import random

from feedmill.layouts import CATALOGUE_ARRAYS, EMPLOYEE_FIELDS, IMPRESSION_FIELDS
from feedmill.sources.schemas import impression_feed_schema
from tests.support import time_at, make_csv_line

# Characters above U+FFFF sort differently in UTF-16 order than in code point order.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "～",
    "😀",
    "#x",
    "null",
    "\\",
    '\\"',
]
CSV_EDGE_CASE_TEXTS = [
    *TEXTS,
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "a\nb",
    "a\rb",
    "\t",
    "x" * 9000,
]
USERS = [
    None,
    "",
    "u1",
    "u1",
    "u1",
    "U1",
    "u2",
    "00000000-0000-0000-0000-000000000000",
    "😀",
    "～",
]
IDS = [None, "", "i1", "i1", "I1", " i1", *(f"i{i}" for i in range(40))]
ADVERTISER_IDS = [None, -1, 0, 7, 7, 7, 7, 8, 9, 10, 11, 12, 13, 99, 2**63 - 1]
NAMES = [
    None,
    "",
    " ",
    "Acme",
    "ACME ",
    " acme",
    "Acne",
    "Acmé",
    "ACMÉ",
    "Ace",
    "a|b",
    "Oak",
]
KEYS = ["7", "7", "7", "007", " 7", "7 ", "", "0", "00", "8", "9", "-7", "x", "99", "٧"]
NUMBERS = [
    "",
    "1",
    "2",
    "007",
    "-3",
    "-0",
    "+4",
    " 5",
    "6.0",
    "٧",
    str(2**63 - 1),
    str(2**63),
]
PRICES = [
    "",
    "0",
    "1",
    "2.25",
    "0.0001",
    "1.00001",
    "1.",
    ".5",
    "-1",
    "1e3",
    "999999999.9999",
]
TARGETINGS = [
    None,
    "",
    ";",
    "aud=a;aud=b;aud=c;aud=d;aud=e",
    "aud=a;aud=b;aud=c;aud=d;aud=e;aud=a",
    "aud=a;aud=b;aud=c;aud=d;aud=😀;aud=～",
    "aud=b;aud=a;aud=;AUD=x; aud=y;=v;k;k=;k=a=b;aud=a=b",
]
TIMES = [
    "2025-02-03T00:00:14.999999",
    "2025-02-03T00:00:15.000000",
    "2025-03-09T02:30:00.000000",
    "1969-12-31T23:59:59.999999",
    "2025-02-30T00:00:00.000000",
    "2025-02-03T24:00:00.000000",
    "2025-02-03T00:00:60.000000",
    "2025-02-03 00:00:00.000000",
    "2025-02-03T00:00:00.000",
    "2025-02-03T00:00:00.000000Z",
    "",
]
IMPRESSION_FILES = [
    "impressions_data.csv",
    "impressions_data_1.csv",
    "impressions_data 2+é%.csv",
    "impressions_data_3.csv",
    "impressions_data_4.csv.tmp",
    "impressions_data_5xcsv",
    "Impressions_data_6.csv",
]
MALFORMED_CSV_LINES = [
    "",
    " ",
    ",",
    '"',
    '""',
    '"a',
    'a"b',
    '"a"b',
    '"a",',
    '"a""",""""',
    "," * 80,
]


def generate_edge_case_tables():
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    lines_by_table = {
        "impression_lines": _generate_impression_lines(rng),
        "small_impression_lines": _generate_small_feed_lines(rng),
        "advertiser_lines": _generate_dimension_lines(
            rng, [_nulls_to_empty(NAMES), ["Brand", ""], ["AA", "", "bb"]]
        ),
        "country_lines": _generate_dimension_lines(
            rng,
            [
                ["AA", "BB", ""],
                ["Éire", "New Land", " Oz"],
                ["en|ga", "xx"],
                ["EUR", "OZD"],
            ],
        ),
        "department_lines": _generate_dimension_lines(
            rng, [["R&D", "Sales #1", ""], ["1999"]]
        ),
        "employee_lines": _generate_employee_lines(rng),
        "catalogue_lines": _generate_catalogue_lines(rng),
        "text_lines": [
            "It's it, It's café 42",
            "",
            "'' ' it’s",
            "\ta-b  B ",
            "x y " * 3000,
        ]
        * 3,
    }
    tables = {
        name: _to_line_rows(rng, lines, IMPRESSION_FILES)
        for name, lines in lines_by_table.items()
    }
    pool_files = ["places.txt", "systems.txt", "businesses.txt"]
    tables["pool_lines"] = _to_line_rows(
        rng, ["a,b,007", "a,b,007", " c , d ", "alone", ""] * 3, pool_files
    )
    return {
        **tables,
        "impressions": _generate_impressions(rng),
        "advertisers": _generate_advertisers(rng),
    }


def _nulls_to_empty(values):
    return [value or "" for value in values]


def _to_line_rows(rng, lines, file_names):
    """Return shuffled line rows with non-contiguous IDs and arrival times staggered by file."""
    rows = []
    for i, line in enumerate(lines):
        file_index = i * len(file_names) // len(lines)
        landed_at = time_at(
            days=2 * file_index - rng.choice([0, 1]), microseconds=rng.choice([-1, 0])
        )
        rows.append((3 * i**5 - 50, file_names[file_index], landed_at, line))
    return rng.sample(rows, len(rows))


def _generate_impressions(rng):
    # Cover intervals of exactly one window, session gap, hour and day, then add outlier timestamps.
    event_times = [
        time_at(days=day, seconds=second, microseconds=microsecond)
        for day in (0, 1, 2, 5, 6)
        for second in (0, 15, 1800, 3600)
        for microsecond in (-1, 0, 1)
    ]
    event_times += [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2024, 11, 3, 1, 30)]
    arrival_lags = [dt.timedelta(hours=hours) for hours in (-30, 0, 0, 0, 1, 6, 100)]
    arrival_lags.append(dt.timedelta(hours=1, microseconds=1))
    column_values = {
        "user_id": USERS,
        "advertiser_id": ADVERTISER_IDS,
        "order_id": [None, 1, 1, 1, 2, 3],
        "creative_version": [None, 1, 2],
        "custom_targeting": TARGETINGS,
        "site_domain": TEXTS,
        "country_id": [None, *KEYS],
        "country_name": [None, "", "Éire", "ÉIRE ", "Eire", "oz"],
        "region_name": [None, "", "North"],
        "city": CSV_EDGE_CASE_TEXTS,
        "browser": [
            None,
            "",
            "Kite/12.3 (a, b)",
            "Kite/012",
            " Kite/1",
            "Kité/1",
            "Kite/x",
        ],
        "os": [None, "", "One", "One"],
        "impression_id": IDS,
    }
    rows = []
    for event_time in rng.choices(event_times, k=300):
        row = {name: rng.choice(values) for name, values in column_values.items()}
        rows.append(
            {
                **row,
                "event_time": event_time,
                "landed_at": event_time + rng.choice(arrival_lags),
            }
        )
    rows.append(
        {"event_time": dt.datetime(1969, 12, 31, 23, 59, 59, 5), "landed_at": time_at()}
    )
    rows += rng.sample(rows, 30)
    rows += [{**row, "landed_at": time_at(days=9)} for row in rng.sample(rows, 30)]
    return rows + [{**row, "city": rng.choice(TEXTS)} for row in rng.sample(rows, 60)]


def _generate_advertisers(rng):
    timestamps = [
        time_at(days=day, microseconds=microsecond)
        for day in (-9, 0, 1, 2, 5)
        for microsecond in (0, 1)
    ]
    rows = [
        (
            rng.choice(ADVERTISER_IDS[:-2]),
            rng.choice(NAMES),
            "Brand",
            region,
            rng.choice(timestamps),
        )
        for region in rng.choices([None, "", "AA", "aa", "BB"], k=30)
    ]
    rows += [
        (7, f"Name {i // 2 % 3}", None, "AA", time_at(minutes=45 * i))
        for i in range(150)
    ]
    rows += [
        (200 - i // 2, f"Link {(i + 1) // 2}", None, None, time_at()) for i in range(20)
    ]
    return [(5 * i, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_impression_lines(rng):
    column_values = {
        "time": TIMES,
        "advertiserid": KEYS,
        "creativesize": ["1x1", "2x2", ""],
        "countryid": KEYS,
        "browser": [
            "Kite",
            "Kite",
            "Kite",
            '"Kite"',
            '"Kite (a, b)"',
            '"10"", wide"',
            '"open, a',
        ],
        "os": ["One", "Two", ""],
        "iscompanion": ["true", "TRUE", "false", " true", ""],
        "devicecategory": ["Desk", "Slate", ""],
        "dealtype": ["", "fixed"],
        "sellerreserveprice": PRICES,
        "buyer": ["", "b", "B"],
        "advertiser": [
            *_nulls_to_empty(NAMES),
            "Acmee",
            "cme",
            "Amce",
            "Oa😀",
            "Link 1",
            "Link 11",
            "Link",
        ],
        "impressionid": _nulls_to_empty(IDS),
    }
    lines = [
        make_csv_line(
            IMPRESSION_FIELDS,
            **{name: rng.choice(values) for name, values in column_values.items()},
        )
        for _ in range(150)
    ]
    return _inject_malformed_lines(rng, lines, IMPRESSION_FIELDS, cuts=(11, 12, 29, 52))


def _generate_small_feed_lines(rng):
    column_names = impression_feed_schema().names
    column_values = {
        "event_time": TIMES[:4] * 5 + TIMES,
        "advertiser_id": NUMBERS[:5] * 4 + NUMBERS,
        "creative_version": NUMBERS[:3] * 6 + NUMBERS,
        "postal_code": ["00123", '""', " "],
        "browser": [
            '"Kite (a, b)"',
            '"10"", wide"',
            '""""',
            "Kite",
            '"Kite (a, b)"',
            '"open',
        ],
        "impression_id": [*_nulls_to_empty(IDS), "i1", "i1", "new 1", "new 2", '"i2"'],
    }
    lines = [
        make_csv_line(
            column_names,
            **{name: rng.choice(values) for name, values in column_values.items()},
        )
        for _ in range(70)
    ]
    return _inject_malformed_lines(rng, lines, column_names, cuts=(1, 7, 28))


def _generate_dimension_lines(rng, column_values):
    keys = [*KEYS[:-2], "0" * 30 + "8", str(2**63)]
    lines = [",".join(map(rng.choice, [keys, *column_values])) for _ in range(24)]
    lines += ['9,"Smith, Sons",Brand,AA', "8,,,", "12,O'Neil_2,a,b"]
    return _inject_malformed_lines(rng, lines, ["id", "name"], cuts=(1, 2, 3))


def _generate_employee_lines(rng):
    column_values = [
        [str(i) for i in range(45)],
        ["Ann Lee", "Ann Lee", "O'Neil #2", "Zoë Ray", "Lee-Ann", ""],
        KEYS,
        ["AA", "BB"],
        ["X"],
        ["1990"],
        ["0", "100", "100", "101", "0250", "999999999", "1000000000", "10.50", "many"],
    ]
    lines = [",".join(map(rng.choice, column_values)) for _ in range(90)]
    return _inject_malformed_lines(rng, lines, EMPLOYEE_FIELDS, cuts=(2, 3, 6))


def _inject_malformed_lines(rng, lines, header, cuts):
    """Add a header and duplicate, truncated, extra-field and unparsable lines, then shuffle."""
    truncated_lines = [
        ",".join(rng.choice(lines).split(",")[:n_fields]) for n_fields in cuts
    ]
    all_lines = [
        *lines,
        *lines[:5],
        *truncated_lines,
        f"{lines[0]},extra",
        ",".join(header),
        *MALFORMED_CSV_LINES,
    ]
    return rng.sample(all_lines, len(all_lines))


def _generate_catalogue_lines(rng):
    arrays = [
        [],
        [""],
        ["a"],
        ["a", "b"],
        ["b", "a", "a"],
        ["", "é", 'x,"y"'],
        ["1"],
    ] * 4
    arrays += [None, "a", [1], ["a", None], [["a"]], {}]
    values = [
        None,
        "",
        "Åland",
        'A, "B"',
        "a\nb",
        " ",
        12,
        1.5,
        True,
        ["x", 1],
        {"k": [None]},
    ]
    lines = []
    for _ in range(90):
        record = {
            "alpha2": rng.choice(["AA", "AA", "BB", "", None, 7]),
            "name": rng.choice(["Oz"] * 12 + values),
            "status": rng.choice(["active", "active", "retired", None]),
            **{
                key: rng.choice(values)
                for key in ("alpha3", "emoji", "ioc", "Name", "other")
            },
            **{key: rng.choice(arrays) for key in CATALOGUE_ARRAYS},
        }
        sampled_fields = dict(
            rng.sample(sorted(record.items()), len(record) - rng.choice([0, 0, 1]))
        )
        lines.append(json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5))
    valid_line = '{"alpha2":"BB","name":"Oz","countryCallingCodes":[],"currencies":[],"languages":["x"]}'
    malformed_lines = [
        "",
        " ",
        "null",
        "7",
        "{}",
        valid_line[:-1],
        f"[{valid_line}]",
        valid_line.replace('"', "'"),
    ]
    malformed_lines += [
        valid_line + suffix for suffix in ("x", "]", ",", f",{valid_line}", valid_line)
    ]
    return [valid_line, *lines[:40], *malformed_lines, f" {valid_line}\t", *lines[40:]]
