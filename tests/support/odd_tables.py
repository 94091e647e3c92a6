"""Small tables of edge cases. All content, including the malformed text, is synthetic test data."""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import cycle

import numpy as np

OLD_RUN = "20240513_000000"
NEW_RUN = "20240520_000000"

JSON_SCALARS = [
    *("null", "true", "false"),
    *(
        "0",
        "0.0",
        "-0",
        "7",
        "100",
        "1e2",
        "100.00",
        "99.99",
        "-12.50",
        "1e-09",
        "0.000000001",
    ),
    *(
        "9007199254740993",
        "9007199254740992",
        "2.5E+12",
        '""',
        '"0"',
        '" 12.5 "',
        '"1e3"',
        '"12,5"',
        '"012"',
        '"7\\n"',
    ),
    *(
        '"NEW"',
        '"NEW"',
        '"new"',
        '"PAID"',
        '"paid"',
        '"N\\u0045W"',
        '"Ann"',
        '"ann "',
        '"say \\"1.0\\", [ok]\\\\"',
    ),
    '"\\ud83d\\ude00 Zo\\u00eb"',
]
FIELD_NAMES = [
    "status",
    "total",
    "customer",
    "note",
    "orderId",
    "meta",
    "Status",
    "a.b",
    "",
    "é",
    "😀",
    "～",
    "x y",
]
INVALID_LINES = [
    *(
        None,
        "",
        "null",
        "17",
        '"text"',
        "not json",
        '{"_id":"cut","total":',
        '[{"_id":"in array"}]',
        "{}",
    ),
    *(
        '{"_id":7}',
        '{"_id":null}',
        '{"_ID":"case"}',
        '{"_id":{"$oid":"x"}}',
        '{"_id":"tail"} x',
        "{'_id':'quotes'}",
    ),
    *(
        '{"_id":"one"}{"_id":"two"}',
        '{"_id":"one"},{"_id":"two"}',
        '{"_id":"bracket"}]',
    ),
]
WORDS = "robin hood prince of thieves gladiator jones's a ab ba i zoë zoe ёлка 東京 x-ray 42 𝒜bc café".split()


def object_id(number):
    return f"{number:024x}"


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_make_order_tables(rng),
        "locations": _make_locations(rng),
        **_make_offer_tables(rng),
        **_make_ledger_tables(rng),
        "dump_lines": _make_dump_lines(rng),
        "change_events": _make_change_events(rng),
        **_make_movie_tables(rng),
    }


def _make_order_tables(rng):
    product_ids = ["P1", "P1", "P2", "p1", " P1", "", None]
    regions = ["W", "E", "w", None]
    categories = ["toys", "Toys", None]
    names = ["Widget One", "widget", "a widget", "x\nwidget", "wídget", " widget", None]
    stale_dependencies = [None] * 4 + [
        {},
        {"products_v1": [None, {"value": {"product_id": "gone"}}], "warehouses_v1": []},
    ]

    def random_struct(**choices):
        return (
            None
            if rng.random() < 0.1
            else {name: rng.choice(options) for name, options in choices.items()}
        )

    return {
        "order_docs": [
            {
                "_id": object_id(i),
                "pk": rng.choice([1, 2, None]),
                "order_number": rng.choice(["A-1", "", "ü\n", None]),
                "category": rng.choice([*categories, "none"]),
                "value": random_struct(
                    product_id=[*product_ids, "P9"], region=[*regions, "N"]
                ),
                "dependencies": rng.choice(stale_dependencies),
            }
            for i in range(60)
        ],
        "products": [
            {
                "_id": object_id(100 - i),
                "name": rng.choice(names),
                "category": rng.choice(categories),
                "value": random_struct(
                    product_id=product_ids, description=["b", 'a "quoted"\n', None]
                ),
            }
            for i in range(30)
        ],
        "warehouses": [
            {
                "_id": object_id(50 - i),
                "value": random_struct(region=regions, warehouse=["z", None]),
            }
            for i in range(9)
        ],
    }


def _make_locations(rng):
    plant_refs = [object_id(0xA0 + i) for i in range(4)] * 2 + [
        object_id(0xA1).upper(),
        object_id(0xFF),
        object_id(1),
    ]
    plant_refs += ["", "xyz", f" {object_id(0xA0)}", f"{object_id(0xA0)}\n"]
    plant_meta = {"mapping": {"atlas": "A", "sap": "S"}}
    plants = [
        {
            "_id": object_id(0xA0 + i),
            "kind": "plant",
            "name": f"Plant {i}",
            "meta": plant_meta,
        }
        for i in range(1, 5)
    ]
    ref_lists = [
        ",".join(rng.choices(plant_refs, k=rng.randrange(6))) for _ in range(30)
    ]
    metas = [
        {"mapping": {"atlas": "F"}, "hierarchy": {"parents": {"loc_plants": text}}}
        for text in [*ref_lists, None]
    ]
    facilities = [
        {
            "_id": object_id(i),
            "kind": "facility",
            "name": rng.choice(["b", "B", "😀", "～", None]),
            "meta": meta,
        }
        for i, meta in enumerate([*metas, None, {}, {"hierarchy": {}}])
    ]
    return [
        *plants,
        {"_id": object_id(0xA0), "kind": "plant"},
        {"_id": object_id(0xFF), "kind": "depot"},
        *facilities,
    ]


def _make_offer_tables(rng):
    days = [datetime(2024, 5, 28) + timedelta(days=day) for day in range(11)]
    offer_keys = [
        ("hot", "tile", "NA"),
        ("hot", "reel", "NA"),
        ("b", "tile", None),
        ("", "", ""),
    ]
    offer_keys += [(f"offer {i}", "tile", "BR") for i in range(25)]
    key_fields = ("offer_id", "widget_type", "target_country", "ifa")
    offers = [
        {
            "_id": dict(zip(key_fields, key)),
            "range_from_time": days[0] if i < 4 else rng.choice([*days, None]),
            "range_to_time": rng.choice([*days, None]),
        }
        for i, key in enumerate(offer_keys)
    ]
    event_keys = [
        *offer_keys,
        *offer_keys[:1] * 15,
        ("HOT", "tile", "NA"),
        (None, None, None),
    ]
    timestamps = [
        day + timedelta(microseconds=offset)
        for day in days
        for offset in (-1, 0, 10**10)
    ]
    events = [
        {
            "_id": dict(
                zip(
                    key_fields,
                    (*rng.choice(event_keys), rng.choice(["d1", "d2", "d3", "", None])),
                )
            ),
            "event_time": rng.choice([*timestamps, None]),
            "weight": rng.choice([None, None, 0.0, 1.0, 2.5, -1.0, 1e9]),
            **{
                name: rng.choice(["x", "y", None, None])
                for name in ("offer_group_id", "agency_id", "advertiser_id")
            },
        }
        for _ in range(400)
    ]
    return {"offers": offers, "offer_events": events + events[:20]}


def _make_ledger_tables(rng):
    balances = [
        "700",
        "100",
        "100",
        "35.50",
        "0",
        "-20",
        None,
        None,
        "60",
        "9999999999999999.99",
    ]
    accounts = [
        {"_id": f"a{i}", "owner": f"Owner {i}", "balance": b and Decimal(b)}
        for i, b in enumerate(balances)
    ]
    account_ids = [*(f"a{i}" for i in range(7)), *["a0"] * 5] * 3 + ["A0", None]
    transfers = []
    for i in range(400):
        created_at = datetime(2024, 3, 8, 1, 59) + timedelta(
            hours=rng.randrange(0, 120, 3)
        )
        delay_seconds = rng.choice([*[10.5] * 12, -5, 119.999999, 120, 500, None])
        amount = rng.choice(
            [*["0.01", "5", "10", "35.50", "60", "100"] * 4, "0", "-1", None]
        )
        transfers.append(
            {
                "_id": object_id(i * 7919 % 1000),
                "from_account": rng.choice(account_ids),
                "to_account": rng.choice([*account_ids, "a9"]),
                "amount": amount and Decimal(amount),
                "created_at": created_at,
                "decision": rng.choice(
                    [*"Y" * 20, "N", "N", "y", "Y ", "", None, None, None, None]
                ),
                "decided_at": (
                    None
                    if delay_seconds is None
                    else created_at + timedelta(seconds=delay_seconds)
                ),
                "note": rng.choice(["", "note", None]),
            }
        )
    return {"accounts": accounts, "transfers": transfers}


def _random_json_value(rng, depth):
    sample = rng.random()
    if depth and sample < 0.15:
        return _random_json_object(rng, depth=depth - 1)
    if depth and sample < 0.25:
        return (
            "["
            + ", ".join(
                _random_json_value(rng, depth - 1) for _ in range(rng.randrange(3))
            )
            + "]"
        )
    return rng.choice(JSON_SCALARS)


def _random_json_object(rng, overrides=None, depth=3):
    members = {
        name: _random_json_value(rng, depth)
        for name in rng.choices(FIELD_NAMES + FIELD_NAMES[:3] * 2, k=rng.randrange(6))
    }
    pairs = [
        (name, text)
        for name, text in (members | (overrides or {})).items()
        if text is not None
    ]
    rng.shuffle(pairs)
    colon = rng.choice([":", " : "])
    serialized = (
        json.dumps(name, ensure_ascii=rng.random() < 0.5) + colon + text
        for name, text in pairs
    )
    return "{" + ",".join(serialized) + "}"


def _random_order_json(rng, document_id):
    address = f'{{"address":{{"city":{rng.choice(JSON_SCALARS)},"zip":null}}}}'
    address_variants = ['{"address":null}', f"[{address}]", address, address]
    line_items = f'[{{"_id":1,"sku":{rng.choice(JSON_SCALARS)}}},3,null,[{{"_id":2}}]]'
    overrides = {
        "_id": json.dumps(document_id),
        "shipping": rng.choice([None, None, "null", "{}", '"post"', *address_variants]),
        "lines": rng.choice(
            [None, None, "[]", '{"_id":1,"sku":"s"}', line_items, line_items]
        ),
    }
    if rng.random() < 0.3:
        overrides |= {
            "status": '"NEW"',
            "total": rng.choice(["100", "1e2", "0.1", "1e-09", "2.5E+30", '"100"']),
        }
    return _random_json_object(rng, overrides)


def _random_order_id(rng):
    return rng.choice(
        [f"o{rng.randrange(70)}"] * 9 + [rng.choice(["", 'q"uo\\te', "O1", "ü"])]
    )


def _make_dump_lines(rng):
    timestamps = [
        "2024-03-10T02:30:00Z",
        "2024-05-14T09:30:00.123456Z",
        "2024-05-14T09:30:00.1234567Z",
        "2024-05-14",
    ]
    timestamps += [
        "2023-02-29T00:00:00Z",
        "2024-05-14T24:00:00Z",
        "2024-05-14T09:30:00+01:00",
        "2024-05-14T09:30:00Z\n",
    ]
    json_times = [
        *(json.dumps({"$date": ts}) for ts in timestamps),
        '{"$date":1715679000}',
        json.dumps(timestamps[0]),
        None,
    ]
    nested_doc = '{"_id":"deep","meta":' + '{"n":[' * 30 + '"bottom"' + "]}" * 30 + "}"
    shared_docs = [_random_order_json(rng, f"same{i}") for i in range(3)]
    long_note_docs = [
        json.dumps({"_id": f"long{size}", "note": "é" * size}) for size in (2000, 2001)
    ]
    collections = {
        (OLD_RUN, "shop", "orders"): [
            '{"_id":"spelled","a":1e2,"b":[1e-09,{"x":1,"y":"\\u0041"}]}',
            '{"_id":"precise","a":9007199254740993,"b":1e2,"c":null}',
            *shared_docs,
            *(_random_order_json(rng, _random_order_id(rng)) for _ in range(60)),
        ],
        (NEW_RUN, "shop", "orders"): [
            ' {"b":[0.000000001,{"y":"A","x":1.0}],"a":100,"_id":"spelled"} ',
            '{"_id":"precise","a":9007199254740992,"b":100}',
            '{"_id":"hot","status":"NEW","meta":{"delivery":{"by":"air"},"k":null}}',
            *shared_docs,
            *long_note_docs,
            nested_doc,
            *INVALID_LINES,
            *(_random_order_json(rng, _random_order_id(rng)) for _ in range(120)),
        ],
        (NEW_RUN, "shop", "order_patches"): [
            '{"_id":"hot","meta":{"delivery":{"by":null,"new":{"gone":null,"kept":[{"x":null}]}}},"status":{"a":null}}',
            *(_random_order_json(rng, _random_order_id(rng)) for _ in range(70)),
        ],
        (NEW_RUN, "shop", "order_requests"): [
            *(
                f'{{"_id":"r{i}","body":{{"customer":{s},"status":{s},"total":{s}}}}}'
                for i, s in enumerate(JSON_SCALARS)
            ),
            *(
                f'{{"_id":"s{i % 12}","body":{_random_json_value(rng, 2)}}}'
                for i in range(15)
            ),
            '{"_id":"nested","body":{"customer":["A"],"total":{"a":1}}}',
            *INVALID_LINES[:4],
        ],
        (NEW_RUN, "ads", "impressions"): [
            _random_json_object(
                rng,
                {
                    "_id": f'"i{i}"',
                    "offer": f'{{"offerId":{s}}}',
                    "weight": s,
                    "time": time,
                },
            )
            for i, (s, time) in enumerate(zip(JSON_SCALARS, cycle(json_times)))
        ],
        (OLD_RUN, "Shop", "gone"): shared_docs,
        (OLD_RUN, "admin", "settings"): shared_docs,
        (NEW_RUN, "admin", "settings"): [*shared_docs, ""],
        (NEW_RUN, "Admin", ""): shared_docs,
        (NEW_RUN, "007 é/*%=+", "a/b"): shared_docs,
        (OLD_RUN, "broken", "all"): shared_docs,
        (NEW_RUN, "broken", "all"): INVALID_LINES[:3],
    }
    lines = [
        (*collection_key, doc)
        for collection_key, docs in collections.items()
        for doc in docs
    ]
    rows = [
        dict(zip(("line_id", "backup_run", "db", "coll", "doc"), (i * 3, *line)))
        for i, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _make_change_events(rng):
    namespaces = [{"db": "shop", "coll": "orders"}] * 20 + [
        {"db": "shop", "coll": "carts"},
        {"db": "shop"},
        None,
    ]
    namespaces.append({"db": "admin", "coll": "settings"})
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 5, 31, 23, 59, 59, 500000),
        datetime(2024, 6, 1),
    ]
    events, pre_images = [], {}
    for i in range(500):
        operation = rng.choice(
            [
                *["update"] * 12,
                "insert",
                "insert",
                "replace",
                "delete",
                "delete",
                "drop",
                "Insert",
            ]
        )
        document_id = "hot" if rng.random() < 0.35 else _random_order_id(rng)
        if document_id == "hot" and i > 150:
            operation = "update"
        description = {
            "updated_fields": rng.choice([_random_json_object(rng)] * 6 + [None]),
            "removed_fields": rng.choice(
                [
                    [],
                    [],
                    None,
                    [None],
                    rng.choices([*FIELD_NAMES, "_id", "status"], k=3),
                ]
            ),
        }
        document = rng.choice([_random_order_json(rng, document_id)] * 8 + [None])
        events.append(
            {
                "change_id": (i - 20) * 1000,
                "operation_type": operation,
                "ns": rng.choice(namespaces),
                "document_key": rng.choice([{"_id": document_id}] * 30 + [{}, None]),
                "full_document": (
                    document if operation != "update" or rng.random() < 0.1 else None
                ),
                "full_document_before_change": rng.choice(
                    [None, pre_images.get(document_id), pre_images.get(document_id)]
                ),
                "update_description": (
                    description
                    if rng.random() < (0.95 if operation == "update" else 0.1)
                    else None
                ),
                "cluster_time": timestamps[i * len(timestamps) // 500],
            }
        )
        pre_images[document_id] = document
    for size in (4096, 4097):
        padded = '{"note":"' + "x" * (size - 11) + '"}'
        events.append(
            {
                "change_id": size,
                "operation_type": "insert",
                "ns": namespaces[0],
                "full_document": padded,
            }
        )
        events[-1]["cluster_time"] = timestamps[0]
    events_with_duplicates = events + rng.choices(events, k=40)
    rng.shuffle(events_with_duplicates)
    return events_with_duplicates


def _make_movie_tables(rng):
    np_rng = np.random.default_rng(7)
    centroids = np_rng.normal(size=(4, 384))

    def random_vector():
        return (
            (centroids[rng.randrange(4)] + np_rng.normal(size=384))
            .astype(np.float32)
            .tolist()
        )

    def random_text(word_limit):
        return (
            rng.choice([" ", ", ", " "])
            .join(rng.choices(WORDS, k=rng.randrange(word_limit)))
            .capitalize()
        )

    base_vector = random_vector()
    invalid_vectors = [None, [], base_vector[1:], [0.0] * 384]
    invalid_vectors += [
        [value, *base_vector[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    scaled = [
        [value * factor for value in base_vector]
        for factor in (2, 2.0**100, 2.0**-100, -1)
    ]
    embeddings = [
        *invalid_vectors,
        *scaled,
        *[base_vector] * 40,
        *(random_vector() for _ in range(70)),
    ]
    rng.shuffle(embeddings)
    plots = [
        None,
        "",
        "  ",
        "?!",
        "é" * 2000,
        "é" * 2000 + "x",
        "robin hood",
        "robin hood",
    ]
    movies = [
        {
            "_id": object_id(i * 37 % 211),
            "title": rng.choice([random_text(5)] * 8 + [None]),
            "year": rng.choice([1991, 2000, 2000, None]),
            "genres": rng.choice(
                [
                    None,
                    [],
                    ["action"],
                    [None, "Sci-Fi", "Action", "Action"],
                    ["Drama", "Adventure"],
                ]
            ),
            "plot": plots[i] if i < len(plots) else random_text(12),
            "fullplot": rng.choice([random_text(40), None]),
            "plot_embedding": embedding,
        }
        for i, embedding in enumerate(embeddings)
    ]
    queries = [
        None,
        "",
        "?",
        "Robin ROBIN hood",
        "gladiatr",
        "jons",
        "robni",
        "b",
        "елка zoé",
        "東亰",
        "𝒜b",
        "theives of",
    ]
    requests = [
        {
            "kind": "text",
            "query_text": query,
            "search_path": path,
            "match_criteria": criteria,
            "fuzzy": fuzzy,
        }
        for query in queries
        for criteria in ("all", rng.choice([None, "any", "ALL"]))
        for fuzzy in (True, rng.choice([None, False]))
        for path in [rng.choice(["title", "plot", "fullplot"] * 4 + ["genres", None])]
    ]
    valid_json = [
        json.dumps(values)
        for values in (
            base_vector,
            base_vector,
            scaled[1],
            random_vector(),
            random_vector(),
            random_vector(),
        )
    ]
    scientific_json = "[" + ",".join(f"{value:.8E}" for value in random_vector()) + "]"
    invalid_json = [
        None,
        "",
        valid_json[0][:-1],
        valid_json[0] + "x",
        json.dumps(base_vector[1:]),
        json.dumps([0] * 384),
        "7",
    ]
    invalid_json += [json.dumps([first, *base_vector[1:]]) for first in (None, "1")]
    requests += [
        {
            "kind": kind,
            "query_text": rng.choice(
                [*queries, random_text(4), random_text(4), "x" * 5000]
            ),
            "query_vector": vector_json,
        }
        for kind in ("vector", "hybrid")
        for vector_json in (*valid_json, scientific_json, *invalid_json)
    ]
    return {
        "movies": movies,
        "search_requests": [
            {"request_id": i, **request} for i, request in enumerate(requests)
        ],
    }
