"""A small synthetic dataset with many edge cases. All records, including the corrupted ones, are generated for the tests.

Arrival times are aligned to 30-minute intervals, plus or minus a microsecond, so that many records fall exactly on
the streaming jobs' timeout and gap boundaries. Within a pipeline, duplicates of a key always have the same values.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from corkboard.model import (
    CLICK_SCHEMA,
    FOLLOW_SCHEMA,
    KINDS,
    LINE_SCHEMA,
    STREAM_RECORD_SCHEMA,
)

START = datetime(2023, 11, 9, 12)
HALF_HOUR = timedelta(minutes=30)
MICROSECOND = timedelta(microseconds=1)
NAN = float("nan")

TIMESTAMP_VALUES = [
    *[
        "2019-06-01T10:00:00",
        "2020-02-29 23:59:59.999999",
        "2016-03-13T02:30:00",
        "2015-01-01",
        "2021-07-04T08:15:00Z",
    ],
    *[
        "2018-01-01T03:00:00+05:30",
        "2022-12-31T22:00:00-04:00",
        "2020-12-31T23:59:59",
        "2023-01-15T00:00:00.5",
    ],
    *[
        "1969-12-31T23:59:59",
        "2014-12-31T23:59:59",
        "2021-02-30T08:15:00",
        "0000-00-00 00:00:00",
        "soon",
        "",
        None,
    ],
]

FIELD_VALUES = {
    "unique_id": ["a", "b", "", None],
    "title": [
        "Oak shelf",
        'Say "hi": 1.50',
        "No Title Data Available",
        "no title data available",
        "",
        None,
    ],
    "description": [
        "two\nlines\r\n  \\ 🌿",
        "No description available",
        "No description available Story format",
        "",
    ],
    "follower_count": [
        *[
            "908",
            "136k",
            "2M",
            "1.5k",
            "4.1M",
            " 7 ",
            "-1",
            "0",
            "+3",
            ".5k",
            "2147483647",
            "2147483648",
            "9000M",
        ],
        *["12K", "1,204", "1e3", "4 k", "k", "", "User Info Error", None],
    ],
    "poster_name": [
        *["Ada"] * 6,
        "ada",
        "Ada ",
        "",
        "Zoë",
        "～",
        "🌿",
        *"BCDEFGHIJKL",
        "User Info Error",
        None,
    ],
    "tag_list": [
        "oak,Pine",
        " OAK , oak,,",
        "Été,été",
        "a b,pine",
        ",",
        "",
        "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
        None,
    ],
    "is_image_or_video": ["image", "video", None],
    "image_src": [
        *[f"img/{number}" for number in range(150)],
        *["", "Image src error.", None] * 10,
    ],
    "save_location": [
        "Local save in /a",
        "Local save in Local save in /a",
        "local save in /a",
        "/b",
        "",
        None,
    ],
    "category": ["art", "art", "Art", "art ", "diy", "", "～", "🌿", None],
    "downloaded": [0, 1, 1, 2, None],
    "country": ["Aland", "Aland", "aland", "Île d'Or, The", "", None],
    "latitude": [0.0, -0.5, 0.0005, 12.25, 90.0, -90.0, 90.5, None],
    "longitude": [0.0, -4.125, 180.0, -180.0, 181.0, 12345678.5, None],
    "timestamp": TIMESTAMP_VALUES,
    "first_name": ["Jo", " Jo", "", None],
    "last_name": ["Ó Li", "", None],
    "age": [17, 18, 24, 25, 35, 36, 50, 51, 0, -1, 120, 230, None],
    "date_joined": TIMESTAMP_VALUES,
}

MALFORMED_RECORDS = [
    *[
        None,
        "",
        "  ",
        "gateway timed out",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        '{"ping": true, "hops": [1]}',
    ],
    *[
        '{"KEY": 5',
        '{"KEY": 5} and more',
        '{"KEY": 5}{"KEY": 6}',
        '{"KEY": 5},{"KEY": 6}',
        '[{"KEY": 5}]',
    ],
    *[
        '{"KEY": "7"}',
        '{"KEY": 7.0}',
        '{"KEY": null}',
        '{"KEY": true}',
        '{"KEY": 9223372036854775808}',
    ],
    *[
        '{"KEY": {"KEY": 5}}',
        '{"inner": {"KEY": 5}}',
        '{"IND": 5, "INDEX": 5}',
        "{'KEY': 5}",
    ],
]


def _generate_record(rng, kind, key):
    return {kind.key: key} | {
        name: rng.choice(FIELD_VALUES[name]) for name in kind.schema.names[1:]
    }


def _inject_type_mismatches(rng, record):
    numeric_fields = [
        name for name in ("downloaded", "latitude", "age") if name in record
    ]
    return record | {
        name: rng.choice(["n/a", "21"]) for name in numeric_fields if rng.random() < 0.1
    }


def _to_random_json(rng, record):
    """Serialize a record to JSON, randomizing field order, whitespace, escaping, omitted nulls and extra fields."""
    fields = [
        field for field in record.items() if field[1] is not None or rng.random() < 0.5
    ]
    fields += rng.choice(
        [
            [],
            [],
            [("score", 1)],
            [("score", 0.5)],
            [("meta", {"v": 1.25})],
            [("flag", None)],
        ]
    )
    rng.shuffle(fields)
    separators = rng.choice([(",", ":"), (", ", ": "), (" ,\t", " : ")])
    return rng.choice(["", " "]) + json.dumps(
        dict(fields), separators=separators, ensure_ascii=rng.random() < 0.5
    )


def _make_malformed_records(kind):
    return [
        template and template.replace("KEY", kind.key) for template in MALFORMED_RECORDS
    ]


def _random_boundary_timestamp(rng, start, steps):
    return (
        start
        + rng.choice(steps) * HALF_HOUR
        + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
    )


def _generate_history_rows(rng, kind, keys):
    records = [_generate_record(rng, kind, key) for key in keys if rng.random() < 0.93]
    for record in records[::17]:
        record.update({"latitude": NAN} if "latitude" in record else {})
    rows = records + rng.choices(records, k=40) + records[:1] * 150 + [{}] * 3
    return rng.sample(rows, len(rows))


def _generate_database_rows(rng, kind, records_by_key):
    timestamps = [
        None,
        datetime(2016, 3, 13, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 120),
        datetime(1582, 10, 10),
    ]
    rows = [dict(record) for record in records_by_key.values() if rng.random() < 0.95]
    for i, row in enumerate(rows):
        row.update({kind.time_field: rng.choice(timestamps)} if kind.time_field else {})
        row.update(
            {"latitude": NAN, "longitude": float("-inf")}
            if "latitude" in row and i % 29 == 0
            else {}
        )
    return rng.sample(rows, len(rows))


def _generate_topic_lines(rng, kind, records_by_key):
    records = [
        _inject_type_mismatches(rng, record)
        for record in records_by_key.values()
        if rng.random() < 0.85
    ]
    lines = [
        _to_random_json(rng, record) for record in records + rng.choices(records, k=30)
    ] + _make_malformed_records(kind)
    topic = kind.topic("acct01")
    topic_partitions = [(topic, 0)] * len(lines) + [
        (topic, 1),
        (kind.topic("acct02"), 0),
        (topic.upper(), 0),
        ("a/b=c", 0),
    ]
    landing_times = [
        _random_boundary_timestamp(rng, START, [-24, 0, 24, 24, 60, 72])
        for _ in topic_partitions
    ]
    return [
        {
            "topic": topic,
            "partition_no": partition,
            "file_name": f"{ts:%d%H%f}.json",
            "landed_at": ts,
            "line": line,
        }
        for (topic, partition), ts, line in zip(
            topic_partitions, landing_times, lines + lines[:4]
        )
    ]


def _stream(rng, kind, records_by_key, event_times):
    records = {
        key: _inject_type_mismatches(rng, record)
        for key, record in records_by_key.items()
        if rng.random() < 0.9
    }
    sent_keys = [*records, *rng.choices(list(records), k=50)]
    arrivals = [
        (
            _random_boundary_timestamp(
                rng, event_times[key], [-1, 0, 0, 0, 1, 2, 2, 3, 4, 5, 30]
            ),
            records[key],
        )
        for key in sent_keys
    ]
    hot_key_record = records.get(
        min(records_by_key), records_by_key[min(records_by_key)]
    )
    arrivals += [
        (
            _random_boundary_timestamp(
                rng, START, range(0, 48, len(kind.schema) // 2 + 1)
            ),
            hot_key_record,
        )
        for _ in range(80)
    ]
    payloads = [(ts, _to_random_json(rng, record).encode()) for ts, record in arrivals]
    invalid_utf8 = b'{"' + kind.key.encode() + b'": 5, "x": "\xff"}'
    malformed_payloads = [
        invalid_utf8,
        *[
            None if text is None else text.encode()
            for text in _make_malformed_records(kind)
        ],
    ]
    payloads += [
        (_random_boundary_timestamp(rng, START, range(48)), data)
        for data in malformed_payloads
    ]
    rng.shuffle(payloads)
    return [
        {"sequence_number": 3 * i, "arrived_at": ts, "data": data}
        for i, (ts, data) in enumerate(payloads)
    ]


def _generate_clicks_and_follows(rng, keys, posts):
    """Generate clicks and follows by profiles that have posts, with a third of the clicks skewed to one post."""
    poster_names = sorted({post.get("poster_name") for post in posts}, key=repr)

    def random_timestamp():
        return (
            START
            + rng.randrange(-400, 100) * HALF_HOUR
            + rng.choice([0, 0, 1]) * MICROSECOND
        )

    clicks = [
        {
            "click_id": click_id,
            "viewer_name": rng.choice(poster_names),
            "ind": rng.choice(
                [keys[5], rng.choice(keys), rng.choice([*keys, None, 5])]
            ),
            "clicked_at": rng.choice(
                [*[random_timestamp()] * 20, None, datetime(1970, 1, 1)]
            ),
        }
        for click_id in rng.sample(range(10**6), 3000)
    ]
    follows = [
        {
            "follow_id": i,
            "follower_name": rng.choice(poster_names),
            "poster_name": rng.choice(poster_names),
            "followed_at": random_timestamp(),
        }
        for i in range(400)
    ]
    return {
        "post_clicks": clicks + clicks[:300] + clicks[:1] * 200,
        "profile_follows": follows,
    }


def generate_edge_case_tables(seed=7):
    """Return the rows of every table in the dataset as lists of dictionaries, keyed by table name."""
    rng = random.Random(seed)
    old_keys = [-(2**63), -70_000, -1, 0, *range(10, 900, 3), 2**31, 2**40]
    new_keys = [
        *old_keys[-20:],
        *range(2**40 + 1, 2**40 + 3_000_000, 25_000),
        2**63 - 1,
    ]
    event_times = {key: START + rng.randrange(48) * HALF_HOUR for key in new_keys}
    tables = {"topic_lines": []}
    for kind in KINDS:
        records_by_key = {key: _generate_record(rng, kind, key) for key in new_keys}
        for key, record in records_by_key.items():
            record.update(
                {"timestamp": event_times[key].isoformat()}
                if "timestamp" in record and key % 7
                else {}
            )
        tables[f"topic_{kind.name}"] = _generate_history_rows(rng, kind, old_keys)
        tables[f"source_{kind.name}"] = _generate_database_rows(
            rng, kind, records_by_key
        )
        tables[f"stream_{kind.name}"] = _stream(rng, kind, records_by_key, event_times)
        tables["topic_lines"] += _generate_topic_lines(rng, kind, records_by_key)
    tables["topic_lines"] = [
        line | {"line_id": line_id}
        for line_id, line in enumerate(tables["topic_lines"])
    ]
    return tables | _generate_clicks_and_follows(
        rng, [*old_keys[:30], *new_keys[10:40]], tables["topic_pin"]
    )


def write_dataset(folder, **tables):
    """Write each table as a directory of two Parquet files. Omitted tables are written empty."""
    schemas = {
        "topic_lines": LINE_SCHEMA,
        "post_clicks": CLICK_SCHEMA,
        "profile_follows": FOLLOW_SCHEMA,
    }
    for kind in KINDS:
        schemas[f"topic_{kind.name}"] = kind.schema
        schemas[f"source_{kind.name}"] = kind.database_schema
        schemas[f"stream_{kind.name}"] = STREAM_RECORD_SCHEMA
    for name, schema in schemas.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True)
        for part in range(2):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::2],
                to_arrow_schema(schema, timestamp_utc=False),
            )
            pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")
    return str(folder)
