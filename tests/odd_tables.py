"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed responses and addresses. Values are sampled from
short lists so that every key has ties, duplicates and nulls.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from hearthlake.schemas import SHOWINGS, STAGED_NAMES
from tests.builders import make_arrow_table, day, fetch, instant, epoch_millis

CAPTURE_DAY_OFFSETS = [0, 2, 7, 8, 14, 29, 31, 58]
CITIES = [
    "Alder",
    "Alder",
    "Alder",
    "alder ",
    "Öst  Birch",
    "öst birch",
    "Birch\t",
    "",
    " ",
    None,
]
ZIP_CODES = ["04401"] * 8 + [
    "04402",
    "04403",
    "4402",
    " 04403 -1234",
    "04401\n",
    "99999",
    "",
    None,
]
PRICES = [
    None,
    0.0,
    -0.0,
    1.0,
    -70000.0,
    999.0,
    1000.0,
    97000.0,
    100000.0,
    150000.0,
    2e7,
]
STREETS = [
    "Maple Hollow Road",
    "Maple Holow Road",
    "maple hollow rd.",
    "Oak St",
    "ÖAK  ST",
    "",
]
EDGE_CASE_COORDINATES = [
    (None, -80.5),
    (0.0, 0.0),
    (91.0, 0.0),
    (-0.01, -0.01),
    *[(41.0, -80.5)] * 2,
]
BAD_BODIES = [
    None,
    " \t\r\n",
    "<html>502</html>",
    '{"props": [{"zpid": 1}], "totalPa',
    '{"props": [], "totalPages": 1} and more',
    '{"props": [], "totalPages": 1}, {}',
    "null",
    '[{"props": [], "totalPages": 1}]',
    '{"Props": [], "totalPages": 1}',
    '{"props": "[]", "totalPages": 1}',
    '{"props": [], "totalPages": "1"}',
    '{"props": [{"zpid": 1}], "totalPages": 1.5}',
]


def generate_listings(rng: random.Random, homes: int = 240) -> list[dict]:
    """Generate raw listings that change between captures and can appear twice in one capture."""
    rows = []
    for home_id in range(homes):
        home = _generate_home(rng)
        for capture_day in CAPTURE_DAY_OFFSETS:
            for _ in range(rng.choice([0, 0, 1, 1, 1, 2])):
                new_values = _generate_home(rng)
                changed_fields = rng.sample(list(new_values), rng.randrange(3))
                home = home | {name: new_values[name] for name in changed_fields}
                zpid = rng.choice([home_id] * 8 + [None, 7])
                rows.append(home | {"zpid": zpid, "as_of_date": day(capture_day)})
    return rows


def _generate_home(rng: random.Random) -> dict:
    pick = rng.choice
    nearby = (41 + rng.random() / 4, -80.5 + rng.random() / 4)
    near_antimeridian = (
        60 + rng.random() / 50,
        pick([-1, 1]) * (180 - rng.random() / 50),
    )
    latitude, longitude = pick(
        [nearby, nearby, nearby, near_antimeridian, pick(EDGE_CASE_COORDINATES)]
    )
    return {
        "streetaddress": pick(
            [f"{rng.randrange(12)} {pick(STREETS)}"] * 5 + ["12b Oak St", None]
        ),
        "unit": pick([None, None, "", "Apt 1", "APT-1"]),
        "city": pick(CITIES),
        "state": pick(["QA", "QA", "QE", None]),
        "zipcode": pick(ZIP_CODES),
        "latitude": latitude,
        "longitude": longitude,
        "hometype": pick(["SINGLE_FAMILY"] * 4 + ["CONDO", "LOT", "condo", None]),
        "homestatus": pick(["FOR_SALE"] * 3 + ["PENDING", "for_sale", None]),
        "bedrooms": pick([None, 2.0, 3.0, 3.0, 4.0]),
        "bathrooms": pick([None, 1.0, 1.5, 2.0]),
        "livingarea": pick([None, 0.0, -5.0, 1000.0, 1000.0, 1500.0, 2000.0, 2400.5]),
        "lotareavalue": pick([None, 0.0, 0.5, 21780.0]),
        "lotareaunit": pick([None, "sqft", " Acres ", "acres", "hectares"]),
        "price": pick([pick(PRICES), 1000.0 * rng.randrange(90, 300)]),
        "pricechange": pick([None, 0.0, -3000.0, 100000.0]),
        "datepricechanged": pick(
            [
                None,
                -1,
                2**62,
                epoch_millis(-3),
                epoch_millis(-3) - 1,
                epoch_millis(5, 700),
            ]
        ),
        "pricereduction": pick([None, "$1,500 (May 27)", "$7", "$,5", "1,500", ""]),
        "zestimate": pick([None, 0.0, 100000.0, 180000.0]),
        "rentzestimate": pick([None, -1.0, 1200.0]),
        "taxassessedvalue": pick([None, 0.0, 60000.0]),
        "daysonzillow": pick([rng.randrange(12)] * 8 + [None, -1, 3651, 2**62]),
        "listing_sub_type_is_bankowned": pick([None, None, True, False]),
        "ispreforeclosureauction": pick([None, False, False, True]),
        SHOWINGS: pick([None, [], [_generate_showing(rng) for _ in range(3)]]),
    }


def _generate_showing(rng: random.Random) -> dict | None:
    start = epoch_millis(rng.randrange(3), 360 * rng.randrange(4))
    end = start + rng.choice([-1, 0, 90_500, 6 * 3_600_000, 40 * 3_600_000])
    showing = {
        "open_house_start": rng.choice([start] * 6 + [None, -5]),
        "open_house_end": rng.choice([end] * 6 + [None, 2**62]),
    }
    return rng.choice([showing] * 9 + [None])


def generate_panel(rng: random.Random) -> list[dict]:
    """Generate staged rows up to the first capture date, with three days missing."""
    rows = []
    for raw_row in generate_listings(rng, homes=25):
        listing_day = -rng.randrange(16)
        staged_row = {
            staged_name: raw_row.get(raw_name)
            for raw_name, staged_name in STAGED_NAMES.items()
        }
        for offset in sorted(set(range(max(listing_day, -13), 1)) - {-8, -3, -2}):
            rows.append(
                staged_row
                | {"as_of_date": day(offset), "listing_date": day(listing_day)}
            )
    return rows


def generate_pages(rng: random.Random) -> list[dict]:
    """Generate fetches with failures, duplicates, tied timestamps and conflicting page counts."""
    rows = [
        fetch(body, page=page_number, search=9)
        for page_number, body in enumerate(BAD_BODIES)
    ]
    rows.append(
        fetch('{"props": [{"zpid": 5, "zpid": 5}], "totalPages": 1}', 1, 31, search=8)
    )
    for capture_day in (31, 33, 38):
        for search_id in range(1, 7):
            total_pages = rng.randrange(4)
            for page in range(1, max(total_pages, 1) + 1):
                for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                    envelope = {
                        "props": [
                            _generate_record(rng, capture_day)
                            for _ in range(rng.randrange(5))
                        ],
                        "totalPages": total_pages + rng.choice([0] * 8 + [1, -1]),
                    }
                    valid_body = json.dumps(envelope, indent=rng.choice([None, 1]))
                    response = rng.choice([valid_body] * 6 + [rng.choice(BAD_BODIES)])
                    fetch_row = fetch(
                        response, page, capture_day, search_id, minute=rng.randrange(3)
                    )
                    rows += [fetch_row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_record(rng: random.Random, capture_day: int):
    pick = rng.choice
    record = {
        "zpid": pick([rng.randrange(40)] * 5 + [None, "12", 12.5, 10**20]),
        "city": pick([*CITIES, 5]),
        "zipcode": pick([*ZIP_CODES, 4401]),
        "latitude": pick([41.1, 41, 45.0, "41.1", None]),
        "longitude": pick([-80.4, -80.4, -70]),
        "price": pick(
            [1200, 1200.0, 1.5e22, 99000.25, "on request", "1200", True, [1]]
        ),
        "livingArea": pick([0, 1000, 1200.5]),
        "daysOnZillow": pick([rng.randrange(12)] * 5 + [-1, "3", 20000]),
        "isFeatured": pick([True, False, "true", 1]),
        "listing_sub_type": pick([{"is_FSBA": True}, {"is_FSBA": None}, {}, None]),
        "open_house_info": {
            "open_house_showing": pick(
                [None, "soon", [], [_generate_showing(rng), 3, {"open_house_end": "x"}]]
            )
        },
        "never filled": None,
    }
    if capture_day >= 33:
        record["hoaFee"] = pick([None, 100, 100.5 if capture_day == 38 else 7])
        record["agent"] = pick(
            [{"Office": {"name.en": "Elm", "tags": ["a"]}}, "none", {}]
        )
    partial_record = {key: value for key, value in record.items() if rng.random() < 0.9}
    return pick([partial_record] * 12 + [None, 7, [partial_record], {}])


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every input table to the output directory as Parquet."""
    rng = random.Random(seed)
    pick = rng.choice
    centroids = [
        (41.0, -80.5),
        (41.15, -80.35),
        (None, None),
        (60.0, -179.99),
        (41.0, -80.5),
    ]
    tables = {
        "raw_listings": generate_listings(rng),
        "staged_listings": generate_panel(rng),
        "search_pages": generate_pages(rng),
        "search_areas": [
            {
                "search_id": search_id,
                "region_id": region_id,
                "west": -81.0,
                "east": -80.4,
            }
            | {"south": 41.0, "north": pick([41.0, 42.0])}
            for search_id in range(1, 5)
            for region_id in rng.sample([2399, 2905, 1], 2)
        ],
        "zip_areas": [
            {"zip_code": f"0440{index}", "city": "Alder", "region_name": "Vale"}
            | {"region_id": [1, 2399, 2905][index % 3], "state": pick(["QA", "QE"])}
            | {"latitude": latitude, "longitude": longitude}
            | {"population": [0, 900, None][index % 3]}
            for index, (latitude, longitude) in enumerate(centroids, start=1)
        ],
        "catalog_partitions": [
            {"folder": str(index), "registered_at": instant(0, rng.randrange(9000))}
            | {"layer": pick(["raw", "staged", "curated", "Raw"])}
            | {"dataset": pick(["listings"] * 5 + ["other"])}
            | {"partition_value": _generate_partition_value(rng)}
            for index in range(70)
        ],
        "dashboard_filters": [
            {"filter_id": filter_id, "city": pick(CITIES)}
            | {"zip_code": pick(["04401", "4402", " ", None])}
            | {
                "as_of_date": pick(
                    [None, "", " ", str(day(-1)), str(day(-2)), "2024-7-1", "soon"]
                )
            }
            for filter_id in range(40)
        ],
        "school_ratings": [
            {"school_id": rng.randrange(8), "zip_code": pick(ZIP_CODES)}
            | {
                "rating": pick([None, 1, 5, 10]),
                "published_on": day(rng.randrange(-16, 3, 2)),
            }
            for _ in range(60)
        ],
        "crime_reports": [
            {"report_id": rng.randrange(60), "zip_code": pick(ZIP_CODES)}
            | {
                "occurred_at": pick(
                    [None, *[instant(pick([-95, -90, -4]), pick([0, -0.01]))] * 5]
                )
            }
            | {"reported_at": instant(rng.randrange(3))}
            for _ in range(120)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _generate_partition_value(rng: random.Random) -> str:
    text = str(day(rng.randrange(-14, 9)))
    return rng.choice(
        [text, text, f"{text} ", f"{text} 00:00:00", f" {text}", "2024-02-30", "NaT"]
    )
