"""Small edge-case tables with many nulls, ties, duplicates, hot keys and boundary values.

All data is synthetic, including the malformed JSON and CSV lines.
"""

import json
import unicodedata
from datetime import date, timedelta
from random import Random

from tests.builders import (
    april,
    at,
    entries,
    make_event,
    july,
    june,
    payload,
    make_csv_line_records,
)

CONTRACT_IDS = ["hotel"] * 16 + [f"c{n}" for n in range(24)]
CONTRACT_IDS += [None, "0", "00", "", "C1", "c1 ", "é", "～", "\U0001f3ac"]
APP_NAMES = ["CHANNEL", "KPlus", "VOD", "DANET", "RELAX", "CHILD", "SPORT"] * 3
APP_NAMES += [None, "", "kplus", " Vod ", "PROMO", "ſport"]
DURATIONS = [None, 0, 5, 5, -5, 10, 10, 60, 86_400, 86_401, 2**33]
VIEWING_DAYS = [
    -3,
    0,
    1,
    2,
    3,
    4,
    8,
    9,
    10,
    15,
    16,
    17,
    22,
    23,
    29,
    30,
    31,
    33,
    37,
    38,
    75,
    366,
]

USERS = (
    ["guest"] * 16 + [f"0{n}" for n in range(30)] + [None] * 4 + ["", "1", "\U0001f3ac"]
)
TITLES = [
    "đèn lồng đỏ",
    "night train",
    "night trains",
    "blue lake",
    "lake",
    'a, "b" \\',
    "zoo",
]
TITLES += ["river song", "old mill (2)", "no genre", "～ wave", "\U0001f3ac reel film"]
KEYWORDS = TITLES * 4 + ["night train"] * 25
KEYWORDS += [None, None, "", " ", " ", "́", "NIGHT Train", " night  train\t"]
KEYWORDS += [unicodedata.normalize("NFD", "đèn lồng đỏ"), "den long do", "ĐÈN LỒNG ĐỎ"]
KEYWORDS += [
    "nigt train",
    "nigt trai",
    "ight rain",
    "blue lake 2 night train",
    "blue lakes",
]
KEYWORDS += [
    "reel film",
    "two\nlines",
    "two\r\nlines",
    "#1",
    "%_.*",
    "null",
    "\\N",
    "new show",
]
KEYWORDS += ["lake " * 40 + suffix for suffix in ("x", "y", "yz", "far from it")]
ACTIONS = ["enter"] * 12 + ["quit"] * 5 + [None, "Enter", "enter ", ""]
SEARCH_DAYS = [june(n) for n in (0, 1, 2, 3, 5, 6, 8, 14, 15, 26, 27, 30)]
SEARCH_DAYS += [july(n) for n in (1, 2, 3, 4, 14, 15)] + [
    date(2021, 6, 5),
    date(2022, 9, 1),
]
EVENT_GAPS_SECONDS = [
    0,
    0,
    1,
    30,
    119,
    120,
    120.000001,
    299,
    300,
    300.000001,
    1800,
    1800.000001,
]

GENRES = ["Drama", "Sci-fi", "Quiz", "Drama ", "drama", "～", "\U0001f3ac"]
MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "paused",
    "[]",
    "null",
    "12",
    '{"_source":{"Contract":"c1"',
    "{}",
]
MALFORMED_LINES += [
    '{"_source":null}',
    '{"_source":"x"}',
    '{"_source":[{}]}',
    '{"_Source":{}}',
]
MALFORMED_LINES += [
    '{"_source":{}} tail',
    '{"_source":{}}{"_source":{}}',
    "{'_source':{}}",
]
FILE_NAMES = [f"{april(day):%Y%m%d}.json" for day in (0, 1, 2, 3, 15, 16, 30, 31)] * 3
FILE_NAMES += [
    "20220401.json.tmp",
    "20220431.json",
    "2022041.json",
    "20220402.JSON",
    "notes.txt",
]


def _random_payload(rng: Random) -> dict | None:
    if rng.random() < 0.05:
        return None
    contract = rng.choice(CONTRACT_IDS)
    is_shared_device = rng.random() < 0.02
    mac = (
        f"shared{rng.randrange(9)}"
        if is_shared_device
        else f"{contract}/{rng.randrange(3)}"
    )
    mac = None if rng.random() < 0.1 or contract == "c2" else mac
    return payload(contract, rng.choice(APP_NAMES), rng.choice(DURATIONS), mac)


def _random_viewing_record(rng: Random, ids: int) -> dict:
    day = april(rng.choice(VIEWING_DAYS))
    return {
        "_id": f"r{rng.randrange(ids)}",
        "file_date": day,
        "_source": _random_payload(rng),
    }


def _random_viewing_line(rng: Random) -> str:
    source = _random_payload(rng)
    if source is None or rng.random() < 0.1:
        return rng.choice(MALFORMED_LINES)
    overrides = [{}] * 12 + [{"Contract": 0}, {"Contract": 7}, {"Contract": [1, "x"]}]
    overrides += [
        {"TotalDuration": value} for value in (1.5, 12.0, "12", "", True, 2**63, 10**40)
    ]
    overrides += [
        {"contract": "other", "Extra": {"AppName": "x"}, "a.b": [], 'q"': 'say \\"x":'}
    ]
    fields = list((source | rng.choice(overrides)).items())
    sampled_fields = dict(rng.sample(fields, len(fields) - (rng.random() < 0.1)))
    return json.dumps(
        {"_id": "x", "_source": sampled_fields}, ensure_ascii=rng.random() < 0.5
    )


def _random_search_session(rng: Random) -> list[dict]:
    user_id = rng.choice(USERS)
    day = rng.choice(SEARCH_DAYS)
    day_offset = rng.choice([0] * 8 + [1, -1, -7, -8, -20_000])
    time = (
        at(rng.choice([0, 590, 3_590, 86_300]))
        + (day - june(1))
        + timedelta(days=day_offset)
    )
    events = []
    for _ in range(rng.randint(1, 6)):
        time += timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
        event_time = time if rng.random() < 0.95 else None
        keyword = rng.choice(KEYWORDS)
        action = rng.choice(ACTIONS)
        row = make_event(
            user_id, keyword, day, action, event_time, event_id=rng.randrange(3_000)
        )
        network = rng.choice([None, {"kind": "cable", "isp": None}])
        platform = rng.choice([None, "tv", "tv", ""])
        row["client"] = rng.choice(
            [None, *[{"platform": platform, "network": network}] * 5]
        )
        row["plans"] = rng.choice([None, [], [None], ["basic", ""]])
        events.append(row)
    return events


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every archive table, keyed by table name."""
    rng = Random(seed)
    records = [_random_viewing_record(rng, ids=2_000) for _ in range(900)]
    late_records = [
        _random_viewing_record(rng, ids=300)
        | {"delivery_id": n, "received_at": at(rng.randrange(2))}
        for n in range(250)
    ]
    lines = [
        {
            "line_id": n,
            "file_name": rng.choice(FILE_NAMES),
            "line": _random_viewing_line(rng),
        }
        for n in range(600)
    ]
    events = [row for _ in range(450) for row in _random_search_session(rng)]
    events += rng.choices(events, k=60)
    events += [row | {"folder_date": july(15)} for row in rng.choices(events, k=30)]

    mapped_keywords = [title for title in TITLES if title != "no genre"]
    mapped_keywords += [
        "night train",
        "",
        "Blue Lakes",
        " zoo",
        unicodedata.normalize("NFD", TITLES[0]),
    ]
    keyword_map = entries(
        *[(keyword, rng.choice(GENRES)) for keyword in mapped_keywords]
    )
    keyword_map += keyword_map[:2] + entries(
        (None, "Quiz"), (None, None), ("no genre", None)
    )
    keyword_map += entries(("lake", None), ("null", ""), ("#1", " "))

    labels = make_csv_line_records(
        "a.csv", "﻿No,keyword,category", "1,new show,Quiz", "2,zoo,Wildlife", ""
    )
    labels += make_csv_line_records(
        "b.csv", "no header", ",New  Show, Drama ", '2,"a, ""b"" \\",Quiz', " ", ",,"
    )
    labels += make_csv_line_records(
        "c.csv", "No,keyword,category", "1,new show,Sitcom", '2,"",Quiz', '3,lake,""'
    )
    labels += make_csv_line_records(
        "d.csv", "No,keyword,category", "1,lake", "1,a,b,c", '1,"open,x', '1,a"b,c'
    )
    labels += make_csv_line_records(
        "e.csv", "No,keyword,category", "1, ,Quiz", "2,lake, ", '3,"a"b,c'
    )
    user_contracts = [
        {
            "user_id": rng.choice(
                [user_id for user_id in USERS if user_id is not None]
            ),
            "contract": rng.choice([*CONTRACT_IDS, "only searches"]),
            "linked_at": rng.choice([None, at(0), at(1)]),
        }
        for _ in range(80)
    ]
    return {
        "content_log": records + rng.choices(records, k=50),
        "content_late": late_records,
        "content_lines": lines,
        "search_log": events,
        "keyword_category": keyword_map,
        "label_lines": labels,
        "user_contracts": user_contracts,
    }
