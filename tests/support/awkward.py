"""Small edge-case tables covering ties, nulls, hot keys and unusual formatting.

All data is synthetic: the names and addresses are fictitious, and the malformed lines and corrupt files
are intentional.
"""

import gzip
import json
import random
from datetime import datetime, timedelta

from tests.support.brute_force import EPOCH, hour_folder

START = datetime(2025, 3, 9, 1, 50)
START_MS = (START - EPOCH) // timedelta(milliseconds=1)
LAST_MS_OF_9999 = 253_402_300_799_999

DOCUMENTS = [
    '{"_id":1,"name":"Ana","email":"ana@mail.example","tags":["a","b","c"],"place":{"name":"inner","x":1.50}}',
    '{"_id":1,"name":" Ana ","phone":5550100,"tags":[[1,2],{"k":null}],"rows":[{"qty":1},{"qty":"2"}]}',
    '{"name":"","Name":"kept","email":null,"phone":{"home":"1"},"a.b":true,"a":{"b":false},"tags":"text"}',
    '{"name":1,"name":"last \\u00e9\\n\\ud83d\\ude00","n":-1e3,'
    '"deep":{"k":1,"k":[{},[]]},"big":12345678901234567890123}',
    ' {"café":"é","":0}\n',
    '{"cafe\u0301":"e\u0301","text":"}{"}',
    "{}",
    '{"name":"Bo","name":"Cy","huge":1e400,"long":%s,"tags":[0.1234567890123456789e1,2],"none":{}}'
    % ("7" * 41),
    '{"name":"x","huge":1e400} trailing',
    "",
    "null",
    '[{"name":"x"}]',
    '{"name":"cut',
    '{"name":"x"} trailing',
    '{"name":"x"},{"a":1}',
    '{"name":"x"}]',
    "{'name':'x'}",
    '{"n":NaN}',
    'tab\t "quote" \\ \x01 \x1f \x7f \u2028 \r\n \U0001f600 /',
]
PATCHES = [
    '{"$set":{"tags":[1,2,3,4],"email":"Bo@Mail.example bo@mail.example"},"$unset":{"name":true}}',
    '{"$set":{"name":"Bo","a.b":null},"$unset":{"a.b":1}}',
    '{"$set":[1],"$unset":{"tags":null}}',
    '{"$set":{"n":1},"$set":{"n":2.5,"rows":[]}}',
    "a@b.example.c@d.example+e@f.example x@y @@ z@w.e1",
    '{"$set":{"n":1}} and more',
]


def field(name, /, **attrs) -> dict:
    return {"field": name, "type": "string", **attrs}


def nested_fields(depth: int) -> list[dict]:
    if depth == 0:
        return []
    inner = {"fields": nested_fields(depth - 1)}
    return [
        field(
            f"level{depth}",
            **(inner if depth % 2 else {"items": {"type": "struct", **inner}}),
        )
    ]


SOURCE_FIELDS = [
    field("rs"),
    field("ord", optional=True, parameters={"allowed": "1,2"}),
    field(
        "snapshot",
        optional="true",
        version=1,
        default=False,
        parameters={"allowed": "true, last,false"},
    ),
    field("lsid", parameters={}),
]
DESCRIPTORS = [
    None,
    {},
    {"name": "a", "fields": []},
    {
        "name": "a",
        "type": "struct",
        "fields": [field("op"), field("after"), field("source", fields=SOURCE_FIELDS)],
    },
    {
        "name": "a",
        "fields": [
            field("source", fields=SOURCE_FIELDS),
            field("after"),
            field("op"),
            field("op"),
        ],
    },
    {
        "name": "a",
        "fields": [
            field("op", optional=True),
            field("op", type="int32"),
            field("source"),
            field("source.rs"),
        ],
    },
    {
        "name": "b",
        "optional": True,
        "fields": [
            None,
            field(None, fields=[field("é"), field("Z")]),
            {"version": "2"},
        ],
    },
    {"name": "b", "fields": nested_fields(25)},
    {"name": 7, "fields": [field("op", name="Choice", parameters={"allowed": "c,u,"})]},
]


def line(descriptor: dict | None = None, source: dict | None = None, **payload) -> str:
    """Build a compact JSON change line that is valid unless the overrides invalidate it."""
    defaults = {
        "connector": "store",
        "db": "shop",
        "collection": "carts",
        "rs": "r0",
        "ts_ms": START_MS,
        "ord": 1,
    }
    change = {
        "op": "c",
        "after": DOCUMENTS[0],
        "source": {**defaults, **(source or {})},
        "ts_ms": START_MS,
        **payload,
    }
    return json.dumps(
        {"schema": descriptor, "payload": change},
        ensure_ascii=False,
        separators=(",", ":"),
    )


def make_raw_line(source: str = "", payload: str = "", descriptor: str = "null") -> str:
    """Build a change line from raw JSON fragments, inserted verbatim."""
    return '{"schema":%s,"payload":{"source":{%s}%s}}' % (
        descriptor,
        source,
        payload and "," + payload,
    )


LINES_BY_REASON = {
    None: [
        line(),
        " \t" + line() + " anything {",
        line() + line(op="d"),
        make_raw_line() + line(op="d"),
        json.dumps(json.loads(line(DESCRIPTORS[3], after=DOCUMENTS[-1]))),
        '{"payload":{"source":{}},"schema":{"name":"late"}}',
        '{"p\\u0061yload":{"source":{"\\u006frd":3}}}',
        '{"payload":7,"schema":{"x":1},"schema":null,"payload":{"op":[],"op":"u","source":{"ord":"x","ord":2}}}',
        make_raw_line('"ord":1', '"source":{"rs":"second"}'),
        make_raw_line(
            '"rs":"first","rs":null,"ord":5,"ord":null', '"after":"first","after":null'
        ),
        make_raw_line('"ord":"36","ts_ms":"-007"'),
        make_raw_line('"ord":-36.9,"ts_ms":1.7415e12'),
        make_raw_line(
            '"ord":2147483647.9,"ts_ms":-9223372036854775808',
            '"ts_ms":9223372036854775807',
        ),
        make_raw_line(
            '"h":12,"tord":1.50,"txnNumber":-0,"version":1E+2,"rs":true,"lsid":123456789012345678901234567890'
        ),
        make_raw_line(
            descriptor='{"fields":[{"field":"x","default":0.10,"version":1.9}]}'
        ),
        *(
            line(source={"snapshot": flag})
            for flag in (True, False, "true", "false", "last", "incremental", None)
        ),
        *(
            line(transaction=value)
            for value in (
                {},
                "{}",
                5,
                {"total_order": 1, "id": "é\U0001f600", "x": [1.5]},
            )
        ),
        make_raw_line(
            payload='"after":"","transaction":{"id":"a:1","total_order":1,"data_collection_order":2}'
        ),
        make_raw_line(payload='"transaction":{ "id" : "a" , "id" : "b" }'),
        *(
            line(updateDescription=value)
            for value in ("{}", 1.5, False, [], {"size": 1, "payload": {"source": {}}})
        ),
        line(
            updateDescription={
                "removedFields": ["a", None],
                "truncatedArrays": [{"field": "t", "size": 1}],
            }
        ),
        line(after=',"payload":{"source":{}}}'),
        line(after="x" * 300_000),
    ],
    "malformed": [
        "",
        " \t ",
        "null",
        "[]",
        '"text"',
        "{",
        line()[:-1],
        line()[:40],
        line().replace('"', "'"),
        line()[:-1] + ",}",
        '{,"payload":{"source":{}}}',
        "/* note */" + line(),
        "\u00a0" + line(),
        make_raw_line('"ord":01'),
        make_raw_line('"h":NaN'),
        make_raw_line('"rs":"raw\ttab"'),
        make_raw_line('"rs":"\\x"'),
        make_raw_line(descriptor='{"name":"open"'),
    ],
    "unknown_field": [
        line(before=None),
        line(Op="c", ts_ms="soon"),
        line(source={"shard": {"inside": 1}}),
        '{"extra":1}',
        line({"doc": "x", "fields": [field("a", doc="x"), field("b", doc="y")]}),
        line(
            {
                "fields": [
                    field(
                        "a",
                        items={
                            "version": 1,
                            "fields": [field("b", parameters={"scale": "2"})],
                        },
                    )
                ]
            }
        ),
        make_raw_line('"k\\u00e9y\\n":1'),
    ],
    "bad_type": [
        *(
            line(source={"ord": value})
            for value in (
                "abc",
                "",
                "+1",
                "1.0",
                " 1",
                "1\n",
                "\u0661",
                2**31,
                True,
                [],
            )
        ),
        make_raw_line('"ts_ms":9223372036854775808'),
        make_raw_line('"ts_ms":1e400'),
        *(line(source={"snapshot": value}) for value in ("yes", "TRUE", 1, "")),
        line(after={"unknown": 1}),
        line(transaction=[]),
        '{"payload":"text"}',
        '{"schema":[]}',
        line({"optional": "last"}),
        line({"fields": {"x": 1}}),
        line({"fields": [1]}),
        line({"fields": [field("a", items=[])]}),
    ],
    "missing_field": [
        "{}",
        '{"payload":null}',
        '{"schema":null,"payload":{}}',
        make_raw_line('"ord":1', '"source":null'),
    ],
}

FILE_PATHS = [
    "dump.jsonl",
    "north/sent again/a b+c%20d.jsonl",
    "north/day=1/[x] {y}*.json.gz",
    "north/deep/er/café",
    "south/clean.json.gz",
    "south/clean-too",
    "south/_staging/a.jsonl",
    "south/_day=1/a.jsonl",
    "south/_metadata",
    "north/.a.tmp",
    "south/empty",
    "south/empty.gz",
    "copies/same.gz",
    "copies/same-again",
    "copies/reordered",
    "copies/ends-blank",
]


def make_landing_tables() -> tuple[list[dict], list[dict]]:
    choice = random.Random(1).choice
    namespaces = [
        ("shop", "carts"),
        ("shop", "Carts"),
        ("shop", None),
        ("shop", ""),
        (None, "_a/../b"),
        ("x" * 300, "%"),
    ]

    def make_valid_line() -> str:
        db, collection = choice(namespaces)
        source = {
            "db": db,
            "collection": collection,
            "connector": choice(["store", "Store ", None]),
            "ts_ms": choice([0, *range(START_MS, START_MS + 4)]),
            "ord": choice([1, 2, "3"]),
            "snapshot": choice([None, True, "true", "last"]),
        }
        return line(
            choice(DESCRIPTORS),
            source,
            op=choice(["c", "u", "d", "D", "", None]),
            after=choice([None, *DOCUMENTS]),
        )

    edge_case_lines = [text for texts in LINES_BY_REASON.values() for text in texts]
    valid_lines = [make_valid_line() for _ in range(6)]
    contents = [
        [make_valid_line() for _ in range(120)] + edge_case_lines[0::3],
        edge_case_lines[1::3] + [line()] * 40,
        edge_case_lines[2::3],
        LINES_BY_REASON[None],
        valid_lines,
        valid_lines + valid_lines[-1:],
        *([["hidden and broken", line()]] * 4),
        [],
        [],
        valid_lines,
        valid_lines,
        valid_lines[::-1],
        [line(), "", ""],
        [line(op="its file is unknown")],
    ]
    numbered_lines = [
        (file_id, (position - 2) * (file_id + 1) * 500, text)
        for file_id, texts in enumerate(contents)
        for position, text in enumerate(texts)
    ]
    random.Random(2).shuffle(numbered_lines)
    lines = [
        dict(zip(("line_id", "file_id", "line_no", "line"), (i, *row)))
        for i, row in enumerate(numbered_lines)
    ]
    files = [
        {
            "file_id": file_id,
            "file_path": path,
            "arrived_at": START + timedelta(hours=9 * (file_id % 4)),
            "crlf": file_id % 2 == 1,
            "final_newline": file_id % 3 == 1,
        }
        for file_id, path in enumerate(FILE_PATHS)
    ]
    return lines, files


def make_event(event_id: int, **values) -> dict:
    return {
        "event_id": event_id,
        "received_at": START,
        "op": "u",
        "connector": "store",
        "connector_version": "1",
        "origin": "feed",
        "rs": "r0",
        "db": "shop",
        "coll": "carts",
        "source_ts_ms": START_MS,
        "ord": 1,
        **values,
    }


def change_events() -> list[dict]:
    rng = random.Random(3)
    choice = rng.choice
    sizes = (None, -1, 0, 1, 2, 9)
    truncations = [
        None,
        *(
            {"field": name, "size": size}
            for name in ("tags", "name", None)
            for size in sizes
        ),
    ]

    def make_update_description() -> dict:
        return {
            "removed_fields": choice([None, [], [None, "phone"], ["n", "n"]]),
            "updated_fields": choice(
                [None, None, '{"tags":[5,6,7],"n":"x@y.example"}', *DOCUMENTS[6:12]]
            ),
            "truncated_arrays": choice([None, rng.sample(truncations, 4)]),
        }

    events = []
    for event_id in rng.sample(range(-50, 900), 700):
        db, coll = choice(
            [("shop", "carts"), ("shop", "Carts"), ("crm", "a b*~+/é"), ("", "")]
        )
        source_ts_ms = choice(
            [0, LAST_MS_OF_9999]
            if event_id % 97 == 0
            else range(START_MS, START_MS + 7_200_001, 60_000)
        )
        txn_id = choice([None, "", "T", "\uff5e", "\U0001f600", *map(str, range(150))])
        transaction = {"id": txn_id, "total_order": choice([None, 0, 1, 1, 2, 3])}
        events.append(
            make_event(
                event_id,
                received_at=START
                + timedelta(
                    minutes=rng.randrange(150),
                    milliseconds=choice([0, 0, 0, 1, 59_999]),
                ),
                doc_id=choice([None, 1, 1, 1, *rng.sample(range(2, 70), 6)]),
                op=choice(["c", "r", "d", "U", None, *"uuuuuuu"]),
                after_doc=choice(
                    [None, None, choice(DOCUMENTS[:4]), choice(DOCUMENTS)]
                ),
                patch_doc=choice([None, None, choice(PATCHES)]),
                filter_doc=choice([None, "", '{"email":"cy@mail.example"}']),
                update_description=choice([None, make_update_description()]),
                ts_ms=choice(
                    [
                        None,
                        source_ts_ms - 1,
                        source_ts_ms,
                        source_ts_ms + rng.randrange(100_000),
                    ]
                ),
                txn=choice([None, None, transaction]),
                rs=(
                    choice(["r0", "r0", "R0", "r1"])
                    if 0 < source_ts_ms < LAST_MS_OF_9999
                    else "far"
                ),
                db=db,
                coll=coll,
                source_ts_ms=source_ts_ms,
                ord=choice([-1, 1, 1]),
                snapshot_flag=choice(
                    [
                        None,
                        "false",
                        "TRUE",
                        "incremental",
                        *(["true", "last"] if db else []),
                    ]
                ),
                h=choice([None, -(2**63)]),
                seq=choice([None, '["a"]']),
            )
        )
    return events + [{**choice(events[:15]), "event_id": 1000 + i} for i in range(60)]


def stored_docs() -> list[dict]:
    choice = random.Random(4).choice
    timestamps = [
        None,
        START_MS,
        START_MS + 3_600_000,
        START_MS + 6_000_000,
        START_MS + 9_000_000,
    ]
    return [
        {
            "doc_id": doc_id,
            "db": "old",
            "coll": "old",
            "body": choice([None, *DOCUMENTS[:9]]),
            "as_of_ms": choice(timestamps),
        }
        for doc_id in range(1, 90, 2)
    ]


def service_replies() -> list[dict]:
    scenarios = [
        [(200, 120_000)],
        [(200, 120_001)],
        [(503, 119_000), (200, 0)],
        [(503, 119_000), (400, 1)],
        [(None, 119_001)],
        [(None, 118_950)],
        [(204, 5), (400, 5)],
        [(429, 1), (408, 1), (599, 1), (600, 1)],
        [(199, 1)],
        [(None, 500_000), (None, 0), (301, 130_000)],
        [(500, 0)] * 45,
    ]
    replies = [
        {
            "event_id": event_id,
            "attempt": attempt,
            "status": status,
            "latency_ms": latency_ms,
        }
        for event_id in range(120)
        for attempt, (status, latency_ms) in enumerate(
            scenarios[event_id % len(scenarios)], start=1
        )
        if (event_id + attempt) % 50
    ]
    return [
        {**reply, "body": [None, "", "réply"][reply["event_id"] % 3]}
        for reply in replies
    ]


def call_traces(events: list[dict]) -> list[dict]:
    rng = random.Random(5)
    choice = rng.choice
    calls = []
    for call_id in range(1200):
        event = choice(events)
        calls.append(
            {
                "call_id": call_id,
                "lookup_id": choice([0, rng.randrange(700), rng.randrange(700)]),
                "event_id": choice(
                    [None, events[0]["event_id"], 5000, *[event["event_id"]] * 5]
                ),
                "job_id": choice([None, 1, 2, 4, 99]),
                "task_id": choice([1, 1, 2]),
                "attempt": choice([1, 1, 2, 3]),
                "client_lib": choice(["a", "A"]),
                "http_method": "POST",
                "url": choice(
                    [
                        "https://one.example",
                        "https://one.example",
                        "https://two.example",
                    ]
                ),
                "started_at": event["received_at"]
                + timedelta(milliseconds=choice([-1, 0, 60_000, 120_000, 120_001])),
                "queue_ms": choice([None, 0, 7]),
                "latency_ms": choice(
                    [None, 0, 1, 60_000, 120_000, rng.randrange(3_000_000)]
                ),
                "request_bytes": choice([None, 0, 200]),
                "status": choice([None, 199, 200, 200, 200, 299, 300, 429]),
            }
        )
    untimed_call = {
        **calls[0],
        "call_id": -1,
        "url": "https://mute.example",
        "latency_ms": None,
        "queue_ms": None,
    }
    return [*calls, untimed_call, *calls[:50], *[calls[1]] * 100]


def lake_files(events: list[dict]) -> list[dict]:
    choice = random.Random(6).choice
    response_bodies = [
        *['{"token":"t"}'] * 6,
        *(
            None,
            "",
            "<html>",
            " <html>",
            '{"error":1}',
            '{"_id":null,"error":1}',
            '{"Token":"t"}',
            '{"token":1}',
        ),
        *(
            ' { "token" : "t" } ',
            '{"token":1,"token":"t"}',
            '{"token":"t"}{"token":"t"}',
            '{"token":"t","_id":1}',
        ),
    ]

    def make_record() -> str:
        change = choice([event for event in events if event["db"] == "shop"])
        source = {
            "rs": choice([None, *[change["rs"]] * 9]),
            "ts_ms": change["source_ts_ms"],
            "ord": change["ord"],
        }
        return line(
            choice(DESCRIPTORS[:4]),
            source,
            op=change["op"],
            after=choice(response_bodies),
            filter='}{"schema":',
        )

    def gzip_members(*texts: str) -> bytes:
        return b"".join(gzip.compress(text.encode()) for text in texts)

    record = make_record()
    boundary_ts_lines = (
        line(source={"ts_ms": ms}, after=None)
        for ms in (None, -1, 1, LAST_MS_OF_9999, LAST_MS_OF_9999 + 1)
    )
    contents = {
        **{
            f"members-{i}.json.gz": gzip_members(*(make_record() for _ in range(15)))
            for i in range(9)
        },
        "lines.json.gz": gzip_members(
            "".join(make_record() + "\r\n" for _ in range(9))
        ),
        "with space": gzip_members(
            record[:30],
            record[30:],
            " ",
            record,
            json.dumps(json.loads(record), indent=1),
        ),
        "far-times.json.gz": gzip_members(*boundary_ts_lines),
        ".unfinished.json.gz": gzip_members(record),
        "_a=b.json.gz": gzip_members(record),
        "zero-bytes.json.gz": b"",
        "cut-off.json.gz": gzip_members(record, record)[:-3],
        "cut-in-header.json.gz": gzip_members(record) + b"\x1f",
        "padded.json.gz": gzip_members(record) + bytes(40),
        "wrong-checksum.json.gz": gzip_members(record)[:-8] + bytes(8),
        "not-gzip.json.gz": record.encode(),
        "not-utf8.json.gz": gzip.compress(
            record.replace("carts", "é").encode("latin-1")
        ),
        "one-invalid.json.gz": gzip_members(record, line(before=None)),
        "with-commas.json.gz": gzip_members(record, ",", record),
    }
    hours = [
        datetime(2024, 12, 31, 11),
        datetime(2024, 12, 31, 12),
        datetime(2025, 1, 1, 11),
        datetime(2025, 1, 1, 12),
    ]
    return [
        {
            "lake_file_id": file_id,
            "folder": hour_folder(hours[file_id % 4]),
            "file_name": name,
            "written_at": START,
            "content": content,
        }
        for file_id, (name, content) in enumerate(contents.items())
    ]


def make_all_tables() -> dict[str, list[dict]]:
    lines, files = make_landing_tables()
    events = change_events()
    return {
        "change_lines": lines,
        "landing_files": files,
        "change_events": events,
        "stored_docs": stored_docs(),
        "service_replies": service_replies(),
        "call_traces": call_traces(events),
        "lake_files": lake_files(events),
        "job_settings": [
            {"job_id": 1, "job_name": "twin"},
            {
                "job_id": 2,
                "job_name": "twin",
                "source_dir": "north/sent again",
                "async_capacity": 3,
                "timeout_s": 1,
            },
            {
                "job_id": 3,
                "job_name": "-x",
                "source_dir": "south/_staging",
                "service_url": "anywhere",
            },
            {"job_id": 4, "source_dir": "north", "async_capacity": 0},
            {"job_id": 5, "timeout_s": -1, "async_capacity": 2**31 - 1},
            {"job_id": 6, "source_dir": "nor"},
        ],
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate([None, *DOCUMENTS] * 60)
        ],
    }
