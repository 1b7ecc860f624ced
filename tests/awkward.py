"""Small input tables with a high proportion of edge cases.

All data here, including the corrupted text and bytes, is synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from spokecast.schema import CONDITIONS
from tests.helpers import (
    HEADER,
    TABLE_SCHEMAS,
    as_outlook,
    forecast,
    make_csv_line,
    message,
    report,
    make_request,
)

NAN, INF = float("nan"), float("inf")
LARGE_INT = 2**62

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Covers a year boundary, a leap day and New York's daylight saving time transitions.
DAYS = [
    datetime(2023, 3, 12),
    datetime(2023, 11, 5),
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 6),
    datetime(2024, 3, 7),
    datetime(2024, 3, 10),
]
EDGE_CASE_DATETIMES = [
    None,
    "",
    " ",
    "5-1-11 7:05",
    "1/1/1 0:0",
    "10-10-1582 12:00",
    "9999-12-31 23:59:59",
    "1-1-0 0:00",
    "0000-01-01 00:00:00",
    "29-2-2023 1:00",
    "1-1-2024 24:00",
    "2024-01-01 00:00:60",
    "2024-1-1 00:00:00",
    "2024-01-01T05:00:00",
    "1-1-2024 5:00\n",
    "1-1-2024 5:00\r",
    " 1-1-2024 5:00",
    "1-1-02024 5:00",
    "\u0661-1-2024 5:00",
    'fault, "gate"\r\n\\N \\',
]
EDGE_CASE_INTS = [
    "",
    " 1",
    "1 ",
    "+1",
    "001",
    "-0",
    "1.0",
    "2147483648",
    "0x1",
    "1e0",
    "NA",
    "9",
]
EDGE_CASE_DOUBLES = [
    "",
    " ",
    " 1.5\t",
    ".5",
    "5.",
    "+7E-1",
    "1e999",
    "NaN",
    "-Infinity",
    "1d",
    ".",
    "1e",
]


def generate_rows_by_table():
    rng = random.Random(7)
    return {
        "rental_history": _generate_history(rng),
        "forecast_requests": _generate_requests(rng),
        "feed_messages": _generate_messages(rng),
        "upload_lines": _generate_upload_lines(rng),
        "forecast_log": _generate_forecasts(rng),
        "outlook_log": list(map(as_outlook, _generate_forecasts(rng))),
    }


def write_tables(folder, rows_by_table):
    """Write all input tables as Parquet; tables missing from `rows_by_table` are empty."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def _random_datetime(rng):
    seconds = rng.choice([0] * 12 + [1, 1800, 3599])
    day = rng.choice(DAYS)
    hour = rng.choice([0, 1, 2, 3, 8, 23])
    return day + timedelta(hours=hour, seconds=seconds)


def _random_datetime_text(rng, time):
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_DATETIMES)
    year_and_time = f"{time.year} {time.hour}:{time.minute}"
    short_formats = [
        f"{time.day}-{time.month}-{year_and_time}",
        f"{time.month:02}/{time.day:02}/{year_and_time}",
    ]
    return rng.choice([str(time)] + ([] if time.second else short_formats))


def _random_conditions(rng):
    def maybe_inject_edge_case(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.06 else value

    temp = round(rng.uniform(-12, 30), 1)
    return {
        "season": maybe_inject_edge_case(rng.randint(1, 4), -1, 0, 100),
        "holiday": maybe_inject_edge_case(rng.randint(0, 1)),
        "workingday": maybe_inject_edge_case(rng.randint(0, 1), 7),
        "weather": maybe_inject_edge_case(rng.randint(1, 3), None, 9, 2**31 - 1),
        "temp": maybe_inject_edge_case(temp, NAN, INF, -0.0, 0.0, -5.0),
        "atemp": maybe_inject_edge_case(temp + rng.gauss(0, 2), -INF),
        "humidity": maybe_inject_edge_case(rng.randint(0, 100)),
        "windspeed": maybe_inject_edge_case(
            rng.choice([0.0, -0.0, 4.999, 5.0, 17.25]), NAN
        ),
    }


def _random_location(rng):
    station_id = rng.choice([1, 1, 1, 2, 3, -4, LARGE_INT])
    city_id = (
        rng.choice([1, 2])
        if station_id == 3
        else {1: 1, 2: 1, -4: 2, LARGE_INT: LARGE_INT}[station_id]
    )
    return {"station_id": station_id, "city_id": city_id}


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _generate_history(rng):
    rows = []
    for i in range(900):
        time = _random_datetime(rng)
        count = rng.choice(
            [None, 0, -3, *(4 * time.hour + noise for noise in range(20))]
        )
        loaded_at = time + timedelta(days=rng.choice([0, 0, 6, 40]))
        values = {
            **_random_location(rng),
            **_random_conditions(rng),
            "count": count,
            "loaded_at": loaded_at,
        }
        if count and values["weather"] == 1:
            values["count"] += 30
        record_id = rng.choice([-LARGE_INT, 0, LARGE_INT]) + i
        rows.append(report(record_id, _random_datetime_text(rng, time), **values))
    missing_weather = {
        "city_id": 3,
        "station_id": 30,
        "weather": None,
        "temp": NAN,
        "count": 0,
    }
    missing_weather_times = ["5-1-2024 8:00", "5-1-2023 8:00", None]
    rows += [
        report(1000 + n, time, **missing_weather)
        for n, time in enumerate(missing_weather_times)
    ]
    rows += [
        report(1003 + n, station_id=40 + n, count=2**31 - 1, temp=None) for n in (0, 1)
    ]
    return _with_duplicates(rng, rows)


def _generate_requests(rng):
    rows = [
        make_request(
            LARGE_INT + n,
            _random_datetime_text(rng, _random_datetime(rng)),
            **_random_location(rng),
            **_random_conditions(rng),
        )
        for n in range(300)
    ]
    rows += [
        make_request(1, weather=4),
        make_request(2, season=5, weather=12),
        make_request(3, None, temp=None),
    ]
    rows += [make_request(4, station_id=30), *[make_request(5, station_id=99)] * 2]
    return _with_duplicates(rng, rows)


def _generate_forecasts(rng):
    rows = []
    for i in range(900):
        time = _random_datetime(rng)
        days = rng.choice([0, 1, 1, 7])
        microseconds = rng.choice([0, 0, 1, -1])
        lead_time = timedelta(days=days, microseconds=microseconds)
        count = rng.choice(
            [None, NAN, INF, -2.5, *(rng.uniform(0, 90) for _ in range(20))]
        )
        values = {
            "batch_id": rng.choice([LARGE_INT, *range(150)]),
            "model_name": rng.choice(["tree", "Tree", "tree ", "forêt"]),
            "station_id": _random_location(rng)["station_id"],
            "count": count,
            "written_at": time - lead_time,
        }
        rows.append(
            forecast(LARGE_INT - i, time if rng.random() > 0.03 else None, **values)
        )
    return [
        *rows,
        forecast(-LARGE_INT, model_name=""),
        forecast(1, datetime(1582, 10, 10)),
    ]


def _random_record_text(rng):
    values = {"season": rng.randint(1, 4), "temp": round(rng.uniform(-5, 25), 2)}
    if rng.random() < 0.4:
        column = rng.choice(CONDITIONS)
        is_double = column in ("temp", "atemp", "windspeed")
        values[column] = rng.choice(EDGE_CASE_DOUBLES if is_double else EDGE_CASE_INTS)
    return make_csv_line(
        _random_datetime_text(rng, _random_datetime(rng)) or "", **values
    )


def _generate_messages(rng):
    valid_body = make_csv_line().encode()
    bodies = [
        (_random_record_text(rng) + rng.choice(["", "", "\r\n", ",x,y"]))
        for _ in range(400)
    ]
    bodies += [
        None,
        b"",
        b",",
        b"," * 8,
        b"5-1-2025 8:00",
        valid_body[:-5],
        HEADER,
        '{"temp": 3}',
    ]
    bodies += [
        b"\xff" + valid_body,
        valid_body + b"\xc3",
        valid_body + b",\xe2\x82",
        b"\xe2" + valid_body[13:],
    ]
    bodies += [
        "\ufeff" + make_csv_line(),
        f'"{make_csv_line()}"',
        make_csv_line().replace(",", ";"),
    ]
    bodies += [make_csv_line() + "," + "z" * 70_000]
    rows = [
        message(
            LARGE_INT + i,
            body,
            rng.choice([None, 1, 1, 2, LARGE_INT]),
            _random_datetime(rng) + timedelta(microseconds=rng.choice([0, 1, 999_999])),
        )
        for i, body in enumerate(bodies)
    ]
    return _with_duplicates(rng, rows)


def _generate_upload_lines(rng):
    def generate_lines(count, suffix=""):
        lines = (_random_record_text(rng) + suffix for _ in range(count))
        return [line for line in lines if not {"\n", '"'} & set(line)]

    def quote_fields(line):
        return ",".join(f'"{field}"' for field in line.split(","))

    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    train_header = f"{HEADER},count"
    repeated_headers = [train_header, f"\ufeff{train_header}", train_header.upper()]
    edge_case_lines = [
        "",
        "   ",
        "\t",
        ",",
        *repeated_headers,
        make_csv_line(),
        f"{make_csv_line()},",
    ]
    files = [
        (
            "train",
            [
                train_header,
                *generate_lines(150, ",17"),
                *edge_case_lines,
                f"\ufeff{make_csv_line()},3",
                f"{make_csv_line()},4,5",
            ],
        ),
        (
            "train",
            [
                f"\ufeff{quote_fields(train_header.title())}",
                *map(quote_fields, generate_lines(40, ",31")),
            ],
        ),
        (
            "train",
            [
                reverse_fields(train_header),
                *map(reverse_fields, generate_lines(40, ",2")),
            ],
        ),
        (
            "train",
            [
                f"{train_header},note,TEMP",
                *generate_lines(30, ',8,"gate, dock",x'),
                f'{make_csv_line()},8,"",',
            ],
        ),
        ("train", [HEADER, *generate_lines(5), ""]),
        ("train", [train_header.replace("k", "\u212a"), *generate_lines(3, ",1")]),
        ("train", [train_header.replace(",", ", "), *generate_lines(3, ",1")]),
        ("train", [train_header]),
        ("train", ["", train_header, "7"]),
        ("test", [HEADER, *generate_lines(80), *edge_case_lines, make_csv_line()]),
        ("test", [train_header, *generate_lines(20, ",NA")]),
        ("test", generate_lines(6)),
        ("archive", [HEADER, *generate_lines(10)]),
        (
            "archive",
            [
                "a,a,,t,u",
                "1,1,,2024-01-01 00:00:00,1",
                f"-2,{LARGE_INT},,,{4 * LARGE_INT}",
            ],
        ),
    ]
    rows = []
    for file_index, (folder, lines) in enumerate(files):
        line_no = rng.choice([0, 0, 41, 999_990])
        for line_index, line in enumerate(lines):
            line_no += rng.choice([1, 1, 1, 3])
            # The header row determines the file's folder, even if later rows disagree.
            row_folder = rng.choice([folder] * 9 + ["test"]) if line_index else folder
            rows.append(
                (
                    LARGE_INT - file_index if file_index % 2 else -file_index,
                    line_no,
                    row_folder,
                    line,
                )
            )
    rng.shuffle(rows)
    return [dict(zip(TABLE_SCHEMAS["upload_lines"], row, strict=True)) for row in rows]
