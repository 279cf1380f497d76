"""Small input tables of edge-case rows. All values, including corrupted ones, are synthetic."""

import json
import random
from datetime import timedelta

from tests.support import at, make_feed_record, make_request

NAN, INF = float("nan"), float("inf")

EDGE_CASE_VALUES = {
    "request_id": [
        *(f"SR-{n}" for n in range(60)),
        *["SR-hot"] * 30,
        *("sr-1", "SR-1 ", "", "V", "é"),
    ],
    "status_desc": [
        "Closed",
        "Resolved",
        "Open",
        "New",
        "Duplicate (closed)",
        "closed",
        "",
        "V",
    ],
    "type_desc": [
        "Pothole",
        "Pothole",
        "Pothole",
        'Café "noise"\n',
        "",
        "V",
        "𝒳" * 700,
        "￮",
    ],
    "method_received_desc": [
        "Phone",
        "Mobile Device",
        "E-Mail",
        "Web",
        "phone",
        "",
        "Velm",
    ],
    "location_county": ["OSPERAN", "Osperan County", "HULVANE", ""],
    "location_city": [
        *(
            "VELMARRA",
            "velm",
            "v",
            " velmara ",
            "ÉSTREL COVE",
            "estrel cov",
            "a\tb  c d",
        ),
        *("o'varrel-on-fenn", "村外", "", " "),
    ],
    "location_zip_code": [
        "00141",
        "00142",
        "00143",
        "141",
        "00141\n",
        "００１４１",
        "",
    ],
    "location_x": [2_000_000.0, 2_000_500.5, 0.0],
    "location_y": [7_000_000.0, 7_000_100.25, 0.0],
}
EDGE_CASE_COORDINATES = [
    *[(36.25, -41.0)] * 4,
    *((36.25 + step * 0.0007, -41.0) for step in range(1, 6)),
    *(
        (36.32, -40.93),
        (36.39, -41.01),
        (0.0, 0.0),
        (0.0, 12.0),
        (-41.0, 36.25),
        (91.0, 0.5),
    ),
    *(
        (90.0, 10.0),
        (90.0, -170.0),
        (-3.0, 179.9999),
        (-3.0, -180.0),
        (INF, 1.0),
        (7e6, -INF),
    ),
]
# Year ends, a leap day, both DST transitions and the boundaries of the queried date range.
EDGE_CASE_TIMESTAMPS = [
    *(
        "2022-12-31 23:59:59.999",
        "2023-01-15 00:00",
        "2023-06-30 23:59:59.999",
        "2023-07-01 00:00",
    ),
    *("2023-11-05 01:30", "2024-02-29 06:00", "2024-03-09 02:30", "2024-03-10 02:30"),
]
HOUR_OFFSETS = [0, 0, 0, 0.25, 0.5, 1, 24, 72, 720, 721, -30]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    extract = [_generate_request(rng) for _ in range(500)]
    return {
        "raw_requests": extract + extract[:40],
        "prior_requests": extract[60:] + [_generate_request(rng) for _ in range(20)],
        "request_updates": _generate_updates(rng, extract),
        "feed_records": [
            {"record_id": record_id, "payload": _generate_payload(rng)}
            for record_id in rng.sample(range(-50, 10**12), 150)
        ],
        "feed_pages": [_generate_response(rng, index) for index in range(90)],
        "zip_areas": _make_zip_areas(),
    }


def _generate_request(rng):
    row = {name: rng.choice(options) for name, options in EDGE_CASE_VALUES.items()}
    row["location_lat"], row["location_long"] = rng.choice(EDGE_CASE_COORDINATES)
    timestamp = at(rng.choice(EDGE_CASE_TIMESTAMPS))
    for name in ("created_date", "status_date", "updated_date"):
        row[name] = timestamp = timestamp + timedelta(hours=rng.choice(HOUR_OFFSETS))
    if rng.random() < 0.02:
        row["status_date"] = at("1969-12-31 23:00")
    for name, value in row.items():
        if rng.random() < 0.015:
            row[name] = rng.choice([None, NAN]) if isinstance(value, float) else None
    return make_request(**row)


def _generate_updates(rng, extract):
    rows = extract[:50] + [_generate_request(rng) for _ in range(200)]
    rows += [
        _generate_request(rng) | {"request_id": f"SR-new-{n % 40}"} for n in range(70)
    ]
    rows += rng.choices(rows, k=40)
    first_delivery = at("2024-02-25 04:00")
    return [
        row
        | {
            "update_id": update_id,
            "delivered_at": first_delivery
            + timedelta(days=rng.choice([0, 1, 7, 14, 15, 28, 35]))
            + timedelta(minutes=rng.choice([0, 0, 0, -90, 1])),
        }
        for row, update_id in zip(rows, rng.sample(range(-100, 5000), len(rows)))
    ]


def _generate_feed_record(rng):
    changes = rng.choice(
        [
            *[{}] * 8,
            *(
                {"sr_created_date": text}
                for text in ("2024", "2024-02-30", "2024-03-10T02", "")
            ),
            *(
                {"sr_status_date": text}
                for text in ("2024-03-01T10:00:00Z", "2024-03-01\n", None)
            ),
            *(
                {"sr_location_x": value}
                for value in (" 1", "1d", "Infinity", ".5e3", 7, True)
            ),
            {
                "sr_location_zip_code": 141,
                "SR_NUMBER": "x",
                "extra": [1, {"sr_number": "y"}],
            },
            {
                "sr_location_lat_long": {"latitude": "36.25"},
                "extra": "true",
                "sr_location": '"{',
            },
        ]
    )
    return make_feed_record(_generate_request(rng), **changes)


def _generate_payload(rng):
    text = _generate_feed_record(rng)
    edge_cases = [None, "", " \n", "null", "[]", "{}", "7"]
    edge_cases += [f"[{text}]", text[:-9], text + " x", text * 2]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.2
        else rng.choice([text, f" {text}\r\n"])
    )


def _generate_response(rng, index):
    edge_cases = ["null", "7", "[]", "{}", json.dumps(make_feed_record())]
    elements = [
        rng.choice(edge_cases) if rng.random() < 0.2 else _generate_feed_record(rng)
        for _ in range(rng.choice([0, 1, 3, 4, 4, 4]))
    ]
    body = f"[{','.join(elements)}]"
    return {
        "response_id": index * 7 % 90,
        "run_id": rng.choice([0] * 8 + list(range(20))),
        "page_offset": rng.choice([0, 0, 0, 3, 4, 8, 2**20 - 2, 2**20, 10**12]),
        "page_limit": 4,
        "fetched_at": at("2024-06-30 00:00"),
        "http_status": rng.choice([200] * 8 + [503, None]),
        "body": rng.choice(
            [body] * 15 + [None, "", body[:-1], body + "]", '{"error":true}']
        ),
    }


def _make_zip_areas():
    concave_polygon = [
        (36.2, -41.1),
        (36.2, -40.9),
        (36.4, -40.9),
        (36.3, -41.0),
        (36.4, -41.1),
    ]
    areas_by_zip = {
        "00141": ("Velmarra", 1000, concave_polygon),
        "00142": (
            "Éstrel Cove",
            0,
            [(36.2505, -41.5), (36.2505, -40.5), (36.9, -41.02)],
        ),
        "00150": ("Velmarre", None, [(36.0, -42.0), (37.0, -40.0)]),
        "00151": (
            "VELMARRA",
            -5,
            [(30.0, -50.0), (30.0, -30.0), (NAN, -40.0), (50.0, -40.0)],
        ),
        "00152": ("Velmarra", 10, [(30.0, -50.0), (30.0, -30.0), (50.0, None)]),
        "00153": ("Velmarra", 10, []),
    }
    return [
        {
            "zip_code": zip_code,
            "city": city,
            "county": "OSPERAN",
            "residents": residents,
            "boundary": [{"lat": lat, "lon": lon} for lat, lon in vertices],
        }
        for zip_code, (city, residents, vertices) in areas_by_zip.items()
    ]
