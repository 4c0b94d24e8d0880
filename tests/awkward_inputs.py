"""Small input datasets that cover many edge cases.

All rows are synthetic, including the deliberately malformed lines.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from inclina.schema import INPUT_SCHEMAS

NAN = float("nan")
BIG_ID = 620_000_000_001

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text):
    return datetime.fromisoformat(text)


EVENTS = [
    # A tie between codes, and the same minute of the hour in two different hours.
    (1, "9-20-300", at("2018-03-01 10:05:00"), 0),
    (1, "9-20-300", at("2018-03-01 10:05:30"), 0),
    (1, "10-20-301", at("2018-03-01 11:05:30"), 2),
    (1, "10-21-300", at("2018-03-02 10:06:30"), 1),
    # A single event.
    (2, "38-115-117", at("2018-03-15 00:00:00"), 0),
    # A duplicate row, a four-part label, an unknown channel, and the same day in two months.
    (3, "5-6-7", at("2018-03-01 08:00:00"), 2),
    (3, "5-6-7", at("2018-03-01 08:00:00"), 2),
    (3, "5-6-7-8", at("2018-04-01 08:00:00"), 3),
    # Only null or invalid values.
    (4, None, None, None),
    (4, None, None, -1),
    # Short, empty and non-ASCII label parts; times in New York's DST gap and overlap.
    (5, "", at("2023-03-12 01:59:59"), 1),
    (5, "a", at("2023-03-12 02:30:00"), 1),
    (5, "A-", at("2023-03-12 03:00:00"), None),
    (5, "--", at("2023-11-05 01:30:00"), 0),
    (5, "６- 6-\U0001f600", None, 0),
    (5, "6\n-6-～", at("2023-11-05 01:30:59"), 0),
    # Timestamps around the Unix epoch, and a code too long to parse as a number.
    (BIG_ID, "1234567890-007-x", at("1969-12-31 23:59:01"), 2),
    (BIG_ID, "1234567890-007-", at("1969-12-31 23:59:59"), 2),
    (BIG_ID, None, at("1970-01-01 00:00:00"), 2),
    # One event per second for over a minute, from a user missing from all other tables.
    *(
        (10002, f"1-2-{s % 7}", at("2023-03-31 23:59:00") + timedelta(0, s), 0)
        for s in range(70)
    ),
]

_PROFILE_HEADER = "\t".join([*(f"V{i}" for i in range(1, 31)), "USRID"])


def _make_profile_line(user_id, first_value="1.5"):
    return "\t".join([first_value, *(str(i / 4) for i in range(29)), str(user_id)])


RAW_FILES = {
    "log_lines": {
        "a.csv": [
            "\ufeffTCH_TYP\tUSRID\tOCC_TIM\tEVT_LBL\tUSRID\r",
            "0\t1\t2023-03-12 02:30:00\t1-2-3\tignored\r",
            "0\t1\t2023-03-12 02:30:00\t1-2-3\tignored",
            '\t002\t\t"quoted\t',
            "-7\t2\t2024-02-29 23:59:59\tNA\t",
            "\r",
            "",
            "1\t1\t2023-02-29 00:00:00\tx\t",
            "1\t1\t2023-03-01 24:00:00\tx\t",
            "1\t1\t2023-03-01 23:59:60\tx\t",
            "1\t1\t2023-03-01T10:00:00\tx\t",
            "1\t1\t0000-01-01 00:00:00\tx\t",
            "1.0\t1\t\tx\t",
            "1234567890\t1\t\tx\t",
            "1\t１\tbad\tx\t",
            "1\t1234567890123456789\t\tx\t",
            "1\t1\t",
        ],
        "b.csv": [
            "USRID\tEVT_LBL\tOCC_TIM\tTCH_TYP",
            "3\t\t\t1\r\r",
            "3\ta\rb\t\t1",
            " 3\t\t\t",
        ],
        "c.csv": ["usrid\tEVT_LBL\tOCC_TIM\tTCH_TYP", "3\tx\t\t1"],
        "headless.csv": [None, "3\tx\t\t1"],
        "only_header.csv": ["USRID\tEVT_LBL\tOCC_TIM\tTCH_TYP"],
    },
    "flg_lines": {
        "B.csv": ["USRID\tFLAG", "1\t1", "2\t1", "3\t0", "USRID\tFLAG"],
        "a.csv": ["FLAG\tUSRID", "1\t01", "0\t1", "2\t2", "\t3", "01\t3", "1\t9"],
        "blank.csv": ["", "5"],
    },
    "agg_lines": {
        "a.csv": [
            _PROFILE_HEADER,
            *(_make_profile_line(user_id) for user_id in (1, 2, 777)),
            *(_make_profile_line(2, text) for text in ("NA", "NaN", "", "-1E+2")),
            *(
                _make_profile_line(1, t)
                for t in ("1e999", "1,5", ".5", "5.", "+1", "inf", "1d", " 1")
            ),
        ],
        "b.csv": [_PROFILE_HEADER, _make_profile_line(777, "NA"), "1\t2"],
        "c.csv": ["V1\tUSRID", "1\t2"],
    },
    "corr_lines": {
        "a.csv": [
            "\ufeff,V1_V2_plus,FLAG,V1_EVT_LBL_len,V1_V2_plus,v1_v2,V2_V1_sub_mul\r",
            "V1,0.1,0.2",
            "V1,0.85,0,9e-1,0.99,0, 0.9\r",
            "V1,1,1,1,1,1,1",
            "",
            "V2,-0.9,0,0,0,0,1e999",
            "EVT_LBL_len,0,0,NaN,0,0,0",
            "V1_sub,0,0,0,0,0,0.86",
            "V1_V2_plus,1,0.1,0,0,0,0",
        ],
        "flagless.csv": ["V0_V0,V1_V2", "V1_V2,0.0", "V2,.5"],
        "headless.csv": [None, ",V1_V2"],
    },
}

TEXTS = [
    "甲/b  乙/e。/b 丙/s！/s  ，/s 丁/s。",
    "\u3000 甲/s\t、/m\n\u0085乙/s ，/S ,/s \U00020000/s ",
    "“/s”/e",
    "  ",
    "",
    None,
]


def _make_profiles(user_ids, rng):
    def generate_value(column_index):
        if column_index == 21:
            return 0.0
        if rng.random() < 0.1:
            return rng.choice([None, NAN, -0.0])
        return (
            rng.choice([-1.25, 0.1, 2.0])
            if column_index < 5
            else round(rng.gauss(0, 1), 5)
        )

    return [(user_id, *map(generate_value, range(1, 31))) for user_id in user_ids]


def _make_line_rows(files):
    numbered_lines = (
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    )
    return [line for line in numbered_lines if line[2] is not None]


def write_inputs(input_dir: Path, **tables) -> str:
    """Write each named table to a Parquet file and return the directory path."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        fields = (field.split() for field in INPUT_SCHEMAS[name].split(", "))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def write_empty_inputs(input_dir: Path) -> str:
    return write_inputs(input_dir, **dict.fromkeys(INPUT_SCHEMAS, []))


def write_edge_case_inputs(input_dir: Path) -> str:
    rng = random.Random(7)
    first_run = "2023-01-09_08-15-42"
    second_run = "2023-02-06_09-47-30"
    third_run = "2023-02-20_18-32-55"
    return write_inputs(
        input_dir,
        train_agg=[*_make_profiles([*range(2, 30), BIG_ID], rng), (30, *[None] * 30)],
        test_agg=[*_make_profiles([3, 5, 101], rng), (102, *[7.0] * 30)],
        train_flg=[
            (user_id, int(user_id % 3 == 0)) for user_id in [*range(1, 27), 30, BIG_ID]
        ],
        train_log=EVENTS,
        test_log=[*EVENTS[5:16], (101, "7-7-7", at("2023-03-01 00:00:00"), 1)],
        log_delta=[
            (1, "9-1", at("2018-03-01 10:05:10"), 1, date(2023, 4, 6)),
            (1, "9-20-300", at("2018-03-01 10:05:00"), 0, date(2023, 4, 5)),
            (4, "1-1-1", at("2023-04-05 09:00:00"), 0, date(2023, 4, 5)),
            (99, None, None, None, date(2023, 4, 6)),
        ],
        past_scores=[
            *((user_id, first_run, round(rng.random(), 1)) for user_id in range(1, 40)),
            *((user_id, second_run, 0.1 + 0.2) for user_id in (1, 1, 2, 4, BIG_ID)),
            (1, third_run, None),
            (77, third_run, 5e-324),
        ],
        tagged_text=list(enumerate(TEXTS)),
        **{name: _make_line_rows(files) for name, files in RAW_FILES.items()},
    )
