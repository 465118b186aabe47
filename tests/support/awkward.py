"""Small tables of edge-case rows. All rows, including the corrupted ones, are synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import line

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
DATES = ["20240227", "20240228", "20240229", "20240301", "20240302", "20240304"]
NOON_EPOCH_MS = 1709035200000
MS_PER_DAY = 86_400_000


def _struct(**fields):
    return pa.struct(fields)


_LOG_SCHEMA = _struct(
    line_id=LONG, folder=TEXT, file_name=TEXT, arrived_at=TIME, host=TEXT, line=TEXT
)
SCHEMAS = {
    **dict.fromkeys(
        ["action_log", "order_log", "gateway_log", "menu_log"], _LOG_SCHEMA
    ),
    "usage_rows": _struct(
        usage_id=LONG,
        user_id=LONG,
        biz_code=TEXT,
        dt=TEXT,
        used_at=TIME,
        amount=TEXT,
        tokens=TEXT,
    ),
    "device_reports": _struct(
        report_id=LONG,
        user_id=LONG,
        reported_at=TIME,
        device=_struct(
            model=TEXT,
            os=_struct(name=TEXT, version=TEXT),
            screen=_struct(w=LONG, h=LONG),
        ),
        networks=pa.list_(TEXT),
        apps=pa.list_(
            _struct(
                name=TEXT, store=_struct(mb=LONG), runs=pa.list_(_struct(secs=LONG))
            )
        ),
        crashes=pa.list_(_struct(code=TEXT, fatal=pa.bool_())),
        radio=_struct(
            bands=pa.list_(LONG), cells=pa.list_(_struct(cell=TEXT, dbm=LONG))
        ),
        pings=pa.list_(pa.list_(LONG)),
    ),
    "biz_codes": _struct(biz_code=TEXT, biz_name=TEXT, category=TEXT),
    "field_lists": _struct(list_name=TEXT, log_name=TEXT, field_list=TEXT),
}

UNFRAMED_LINES = [
    "",
    "|#$|#$",
    "\tat com.example.Handler.run(Handler.java:7)",
    "S1|#$B1|#$",
    "S1|#$B1|#$|#${}",
    line({"userId": "a|#$b", "memo": "left|#$right"}) + "|#$",
    line('{"userId":"cut') + line({"userId": "glued"}),
]
_MALFORMED_PAYLOADS = [
    " ",
    "null",
    "[{}]",
    "timed out",
    '{"a":',
    '{"a":1} x',
    "{},{}",
    "{}]",
    "{a:1,}",
]
MALFORMED_LINES = [line(payload) for payload in _MALFORMED_PAYLOADS]


def _make_deeply_nested_line(fields, depth):
    """Build a line with an extra object nested ``depth`` levels deep, ending in an array."""
    nested_json = '{"in":' * depth + '{"xs":[1,2]}' + "}" * depth
    return line(fields).removesuffix("}") + f',"extra":{nested_json}}}'


def _make_order_lines():
    base_order = {
        "orderNo": "N1",
        "ts": NOON_EPOCH_MS,
        "status": "paid",
        "amount": "+7",
        "labels": "a,,b,a, a",
        "note": 'say "é" 😀\n',
        "channel": "web",
        "client": {"os": "x", "geo": {"region": "North", "zone": 1}},
        "tags": [{"name": "t1"}, {}],
        "coupons": [{"code": "c"}],
        "promo": {"codes": [1, None, 1], "gifts": [{"name": "g"}, {}, None]},
        "items": [
            {
                "sku": 1,
                "name": "i",
                "price": 2,
                "spec": {"size": 3},
                "lots": [{"qty": 4}, {}],
            },
            {"sku": 2, "status": None, "price": 5, "spec": {}, "lots": None},
            {"sku": 3, "status": "gone", "lots": []},
        ],
    }
    many_items = [{"sku": n, "price": 0.25, "lots": [{"qty": n}]} for n in range(70)]
    without_note = {key: value for key, value in base_order.items() if key != "note"}
    return [
        [
            line(base_order),
            line(base_order) + "|#$|#$",
            line(base_order, "", ""),
            line(
                "{ orderNo : 'N2' ,\t'note':'it\\'s \"so\"', status:'a', status:'paid', ts:-1 }"
            ),
            line(
                {
                    "orderNo": "N3",
                    "serialNumber": "stale",
                    "bizCode": 5,
                    "dt": "own",
                    "DT": 1,
                }
            ),
            line(
                {
                    "orderNo": "N4",
                    "ORDERNO": "shouted",
                    "tags": [],
                    "items": [{"lots": []}],
                }
            ),
            line({}),
            *UNFRAMED_LINES,
        ],
        [
            line(base_order),
            line(
                {**base_order, "items": many_items, "amount": "2147483647"}, code=" b1 "
            ),
            line(
                {
                    "orderNo": 7,
                    "ts": "12",
                    "note": {"long": True},
                    "amount": 5,
                    "labels": "",
                }
            ),
            line(
                {
                    "orderNo": "N2",
                    "ts": 1.5,
                    "items": [{"sku": "9", "price": "1"}],
                    "client": 3,
                }
            ),
            line(
                {
                    "orderNo": "N5",
                    "extras": [{"a": 1}, {"more": [{}, {}]}],
                    "x": {"y": [1, [2, 3]]},
                }
            ),
            *(
                _make_deeply_nested_line({"orderNo": f"D{depth}"}, depth)
                for depth in (130, 1100)
            ),
            line(
                {"orderNo": "N6", "x": {"y": 4}, "promo": {"codes": [], "gifts": None}}
            ),
        ],
        [line(base_order, "S2"), *MALFORMED_LINES],
        [
            line(
                {
                    **base_order,
                    "ts": NOON_EPOCH_MS - 5,
                    "tags": [1, None, [{"name": "deep"}], {"name": "ok"}],
                }
            ),
            line(
                {
                    "orderNo": "N3",
                    "status": "paid",
                    "items": [5, {"sku": 8, "lots": [None, {}]}],
                }
            ),
            line(
                {"orderNo": "N7", "tags": ["only", "text"], "promo": {"codes": ["1"]}}
            ),
        ],
        [
            line(without_note),
            line({"orderNo": "N8", "note": "never reaches a row", "items": []}),
        ],
        UNFRAMED_LINES[:2],
    ]


def _make_action_lines():
    base_action = {
        "userId": "u1",
        "ts": NOON_EPOCH_MS,
        "action": "push",
        "campaign": "C1",
        "stayMs": "007",
        "topics": "é,é,null,,É",
        "device": {"os": "x", "version": "1"},
        "slots": [{"pos": 1, "offer": "o"}, {"pos": None, "offer": "o"}, {}],
    }
    return [
        [
            line(base_action),
            line(base_action) + "|#$",
            line({**base_action, "action": "click"}, code="B9"),
            *(_make_deeply_nested_line(base_action, depth) for depth in (130, 1100)),
            *UNFRAMED_LINES,
        ],
        [
            line(base_action),
            line({**base_action, "userId": None, "action": "read", "slots": []}),
            *MALFORMED_LINES,
        ],
        [
            line(
                {
                    **base_action,
                    "userId": "guest",
                    "ts": None,
                    "stayMs": " 5 ",
                    "topics": None,
                },
                code="",
            )
        ],
        [
            line(
                {
                    **base_action,
                    "userId": "u2",
                    "slots": [None, {"pos": 2.5, "offer": 3}],
                },
                code="B2",
            ),
            line(
                {
                    "userId": "u2",
                    "ts": NOON_EPOCH_MS + MS_PER_DAY,
                    "action": "click",
                    "campaign": "C2",
                }
            ),
        ],
        [
            line(
                {"userId": "u3", "ts": NOON_EPOCH_MS + 400 * MS_PER_DAY, "topics": ""}
            ),
            line({"ts": -1}),
            line({}),
        ],
        UNFRAMED_LINES[:2],
    ]


def _make_gateway_lines():
    def make_request_line(serial, parent_serial, **extra_fields):
        return line(
            {
                "kind": "req",
                "ts": NOON_EPOCH_MS,
                "parentSerial": parent_serial,
                **extra_fields,
            },
            serial,
        )

    numeric_payload = (
        '{"big":123456789012345678901234567890,"huge":1'
        + "0" * 40
        + '7,"tiny":0.000000012,'
        '"scaled":[1.50e3,25E-3,-0.0,100.0,1e+2],"result":1.50,"whole":2.0,"text":"1.50,"}'
    )
    edge_case_keys = {
        "app.ver": "1",
        "app_ver": "2",
        "nick name": " n ",
        "select": 1,
        "区域": "东",
    }
    return [
        [
            *(
                make_request_line(f"c{n}", f"c{n - 1}" if n else None)
                for n in range(11)
            ),
            make_request_line("c3", "elsewhere"),
            *(
                _make_deeply_nested_line({"kind": "deep"}, depth)
                for depth in (130, 1100)
            ),
            make_request_line("lost", "unknown"),
            make_request_line("below-lost", "lost"),
            make_request_line("self", "self"),
            make_request_line("r1", "r2"),
            make_request_line("r2", "r1"),
            make_request_line("into-ring", "r2"),
            make_request_line(
                "blank", "", traceId="a", legacyFlag=True, head={"sdk": 1}
            ),
            make_request_line("", "c1"),
            line({"kind": "rsp", "ts": None, "retCode": 1}, "c1", "B2"),
            line({"kind": "rsp", "ts": NOON_EPOCH_MS - 9, "retCode": 0}, "c1", "B2"),
            *UNFRAMED_LINES,
        ],
        [
            line(numeric_payload),
            line(
                {"whole": 3, "big": 1, "kind": "rsp", "retCode": "0", "traceID": "b"},
                "S9",
                "",
            ),
            line(
                {
                    "from": "f",
                    "geo.zone": "z",
                    "ext": {**edge_case_keys, "": {"hint": "h"}},
                }
            ),
            line(
                {
                    "geo": {"zone": "no"},
                    "": {"a": 1},
                    'it\'s `${x}` \\ "q"?': {"[0]": [[], [{}]]},
                }
            ),
            line(
                {
                    "pairs": [{"a": 1}, {"A": 2}],
                    "void": None,
                    "none": [],
                    "hollow": {"in": {}},
                }
            ),
            *MALFORMED_LINES,
        ],
        [line({})],
        UNFRAMED_LINES[:2],
        [
            line(
                {
                    "result": [{"code": 1, "msg": "m"}, {}, 5, None, [{"code": 2}]],
                    "retryAfter": [1],
                }
            ),
            line(
                {"result": {"code": "3", "msg": 4}, "serialNumber": {"stale": 1}},
                code="b2 ",
            ),
            *(
                line({"result": value})
                for value in ([], {}, "", "text", False, -7, None)
            ),
        ],
        [
            line(
                {
                    "offers": [
                        {"id": 7, "fee": 1},
                        3,
                        {"id": None, "extras": [{}, {}]},
                    ],
                    "bundles": [
                        {"name": "full", "offers": [{"id": "F", "fee": 0.5}, {}]},
                        {"name": "empty", "offers": []},
                        {"name": "none", "offers": None},
                    ],
                    "others": [],
                },
                code="../B/3",
            ),
            line({"offers": None, "bundles": {"name": "no array"}}),
            line({"a": [{"k": 1, "a": [{"k": 2}, {"k": None}, {"z": {"w": [1]}}]}]}),
        ],
    ]


def _make_menu_lines():
    nested_node = {"id": 0, "badge": "bottom"}
    for level in range(1, 120):
        nested_node = {
            "id": level,
            "title": f"t{level}",
            "nodes": [nested_node, *[{}] * (level % 50 == 0)],
        }
    leaves = [{"badge": None}, {"id": 3, "nodes": None}]
    nodes = [
        {"id": 1, "title": "a", "badge": "new", "nodes": leaves},
        {"id": 4, "nodes": []},
        {"title": 5, "links": [{"id": 6}, {"nodes": [{"id": "7"}]}]},
    ]
    return [
        [
            line({"menuId": "M1", "id": 99, "nodes": nodes}),
            line({"menuId": "M2"}),
            *UNFRAMED_LINES,
        ],
        [line({"menuId": "M3", "nodes": [nested_node]})],
        [line({"menuId": "M4", "nodes": [None, {"id": 1, "title": "x"}]})],
        [
            line(
                {
                    "menuId": "M5",
                    "nodes": [{"id": 1}, {"title": "vanishes", "nodes": []}],
                }
            )
        ],
    ]


def _make_log_rows(log_name, daily_lines):
    hosts = cycle(["app-00", "app-01", None])
    rows = []
    for date, lines in zip(DATES, daily_lines):
        stem = log_name.upper() + date
        midnight = datetime.strptime(date, "%Y%m%d").replace(tzinfo=UTC)
        files = [
            (f"{stem}_1.log", 12, lines),
            (f"{stem}.log", 26, lines[:1]),
            (f"{stem}_3.log", 80, lines[-1:]),
            (
                f"{stem}_4.log.tmp",
                12,
                MALFORMED_LINES[:1] if date == DATES[2] else lines[:1],
            ),
            (f"{stem.lower()}_5.log", 12, lines[:1]),
            (f"{log_name.upper()}20240101_6.log", 12, lines[:1]),
        ]
        for file_name, offset_hours, file_lines in (
            files[3:] if date == DATES[-1] else files
        ):
            for text in file_lines:
                arrived_at = midnight + timedelta(hours=offset_hours)
                rows.append(
                    (len(rows) + 1, date, file_name, arrived_at, next(hosts), text)
                )
    return rows


def _make_usage_rows():
    valid_amounts = ["2147483647", "1", "+7", "-003"]
    amounts = [*valid_amounts, None, "", " 5 ", "1.5", "1e3", "2147483648", "٣", "4\n"]
    token_strings = [
        "a,b,a",
        None,
        "",
        ",,",
        "null, a,A",
        "é,é,😀,￿",
        ",".join("cdefghijklmn"),
    ]
    start = datetime(2024, 2, 27, tzinfo=UTC)
    rows = [
        (
            usage_id,
            [1, None, 2, 1, 3][usage_id % 5],
            ["B1", "B2", None, "b1"][usage_id // 2 % 4],
            DATES[usage_id // 8 % 3],
            None if usage_id % 6 == 5 else start + timedelta(hours=5 * usage_id),
            amounts[usage_id % len(amounts)],
            token_strings[usage_id % len(token_strings)],
        )
        for usage_id in range(24)
    ]
    return [*rows, rows[0], rows[6], (99, 9, "B9", DATES[3], None, "-2147483648", "")]


def _make_device_reports():
    runs = [{"secs": 1}, {"secs": 1}, None, {"secs": None}]
    apps = [
        {"name": "a", "store": {"mb": 1}, "runs": runs},
        {"store": {}, "runs": []},
        {},
        None,
    ]
    radio = {"bands": [1, None], "cells": [{"cell": "c", "dbm": -1}, None]}
    device = {"model": "m", "os": {}, "screen": None}
    reported_at = datetime(2024, 2, 27, tzinfo=UTC)
    base_report = (
        1,
        1,
        reported_at,
        device,
        ["w", "w", None],
        apps,
        [{}, None],
        radio,
        [[1, 2], [], None],
    )
    return [
        base_report,
        base_report,
        (2, *[None] * 8),
        (3, None, reported_at, {}, [], [], [], {}, []),
    ]


def _write(output_dir, tables):
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(output_dir):
    return _write(output_dir, {})


def write_edge_case_tables(output_dir):
    logs = {
        "order_log": _make_order_lines(),
        "action_log": _make_action_lines(),
        "gateway_log": _make_gateway_lines(),
        "menu_log": _make_menu_lines(),
    }
    call_fields = "bizcode, traceId,traceid,traceId,ext_ext_app_ver,offers_id,,void"
    field_lists = [
        ("orders", "order_log", "SERIALNUMBER, items_sku,,note,Note "),
        ("Orders", "order_log", "orderNo"),
        ("action list", "action_log", "userId,device_device_os,slots_offer"),
        ("menus", "menu_log", "menuId,nodes_title"),
        ("blank", "menu_log", " , "),
        ("calls", "gateway_log", call_fields),
        ("draft", "gateway_log", None),
    ]
    return _write(
        output_dir,
        {
            **{
                name: _make_log_rows(name, daily_lines)
                for name, daily_lines in logs.items()
            },
            "usage_rows": _make_usage_rows(),
            "device_reports": _make_device_reports(),
            "biz_codes": [
                ("B1", "one", "billing"),
                ("B2", "two", None),
                ("B3", None, "unused"),
            ],
            "field_lists": field_lists,
        },
    )
