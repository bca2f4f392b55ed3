"""Small edge-case input tables with many ties, hot keys, nulls, boundary values and malformed text.

All data here, including the corrupt lines, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
USERS = [-7, 0, 1, 2**40, 2**63 - 1, *range(10, 22)]
ITEMS = [-3, 0, 2**33, *range(100, 112)]
RATINGS = [1.0, 2.5, 4.0, 5.0, 5.0, None, NAN, -INFINITY]
ENTRIES = [0.0, 1.5, -2.0, None, NAN]
GENRES = [None, "", "A|B", "B|A", "a|b", "𠀀", "ｚ"]

# 2014-03-09 00:00 at UTC+8. 02:00 that day falls in a DST gap in the test session's time zone.
MIDNIGHT_EPOCH_SECONDS = 1_394_294_400
SECONDS_PER_DAY = 86_400

TEXTS = [
    None,
    "",
    "NULL",
    " NULL",
    "北京大学生在北京",
    "山西安徽\t西安\r\n南京",
    '\ufeff"河北"\\河南 ',
    "𠀀𠀁𠀂a12 3.5% 2014年\x7f删μ",
    "e\u0301 é Spark spark的了",
    "甲乙丙" * 400 + "南京",
]
PUBLISH_TIME_STRINGS = [
    "2014年03月09日",
    "2014年03月09日02:30",
    "2014年03月08日12:31",
    "2014年01月01日",
    None,
    "",
    "NULL",
    "2014年02月30日",
    "2014年03月09日24:00",
    "2014年3月9日",
    "2014年03月09日\n",
    "2014-03-09 10:00",
    "２０１４年03月09日",
]

FEED_LINES = {
    "behavior": [
        *(
            "1,2,3,9q8y,7,2014-12-19 23",
            "1,2,3,9q8y,7,2014-12-19 23",
            "001,2,4,,,2014-03-09 02\r",
        ),
        *(
            '999999999999999999,2,1, "x,0,2012-02-29 00',
            "1999999999999999999,2,1,,,2014-12-19 10",
        ),
        *(
            "user_id,item_id,behavior,geohash,category,time",
            "",
            "\r",
            "1,2,3,,7,2014-12-19 10,",
            "1,2,3,,7",
        ),
        *(
            "1,2,5,,7,2014-12-19 10",
            "1,2,01,,7,2014-12-19 10",
            " 1,2,3,,7,2014-12-19 10",
            "1,-2,3,,7,2014-12-19 10",
        ),
        *(
            "1,2,3,,x,2014-12-19 10",
            "1,2,3,,7,2014-12-19 24",
            "1,2,3,,7,2014-02-29 10",
            "1,2,3,,7,2014-12-19 9",
        ),
        *("1,2,3,,7,2014-12-19 10\r\r", "١,2,3,,7,2014-12-19 10"),
    ],
    "catalog": [
        "5,9q8y,7",
        "5,9q8y,7\r",
        "5,,",
        "5, ,7",
        "5,,7 ",
        ",,",
        "5,7",
        "5,,7,",
        "item,geohash,category",
        "",
    ],
    "visits": [
        *(
            f'1\t2\t{MIDNIGHT_EPOCH_SECONDS + 9_000}\t"标题\t\\N \t{text}'
            for text in PUBLISH_TIME_STRINGS
            if "\n" not in str(text)
        ),
        *(
            "1\t2\t0\t\t\t\r",
            "1\t2\t9999999999\tNULL\tNULL\tNULL",
            "1\t2\t19999999999\ta\tb\tc",
            "1\t2\t\ta\tb\tc",
        ),
        *("1\t2\t3\ta\tb", "1\t2\t3\ta\tb\tc\t", "1 2 3 a b c", ""),
    ],
    "ratings": [
        "1::2::3::4",
        "1::2::3.50::4\r",
        "1::2::3.::4",
        "1::2::.5::4",
        "1::2::-1::4",
        "1:::2::3::4",
        "1::2::3",
    ],
    "movies": [
        "1::Up: Again (1999)::A|B",
        "2::::",
        "3:::x::y\r",
        "4::a::b::c",
        "x::a::b",
        "5::a",
        "",
    ],
    "candidates": [
        "1\t2-3-3",
        "1\t-4--x-5 -6-\r",
        "2\t",
        "x\t1",
        "3\t1\t2",
        "4",
        "",
        "5\t1999999999999999999-7",
    ],
}

TWENTY = " ".join(["-1.5"] * 19) + " 2E-3"
EIGHTY_EIGHT = "  ".join(["0"] * 87) + " +7"
EXAMPLE_LINES = {
    "sparse_labeled": [
        *(
            "1 1:0.5 7:-2e1",
            "  0   2:0  ",
            "1",
            "1 1:.5 02:3.",
            "",
            "   ",
            " # note",
            "2 1:1",
            "1 0:1",
            "1 3:1 2:1",
        ),
        *(
            "1 2:1 2:1",
            "1 1000000:1",
            "1 99999999999:1",
            "1 50:NaN",
            "1 51:1e999",
            "1 1:",
            "1 1:1:1",
            "1\t1:1",
            "11:1",
        ),
    ],
    "sparse_keyed": [
        "3-4 999999:1",
        "3-4",
        "3-4-5 1:1",
        "3 1:1",
        "3-4 1:null",
        "#3-4 1:1",
    ],
    "dense_labeled": [
        *(f"1,{TWENTY}", f" 0,{TWENTY} "),
        *(f"1, {TWENTY}", f"1 ,{TWENTY}", f"2,{TWENTY}", f"1,{TWENTY} 1", ""),
    ],
    "dense_keyed": [
        f"3-4,{TWENTY}",
        f"3,{TWENTY}",
        f"3-4,{TWENTY[5:]}",
        f"3-4,{TWENTY[:-4]}-1e999",
        f"3-4;{TWENTY}",
    ],
    "imported_train": [
        f"3,4  {EIGHTY_EIGHT} 1 ",
        *(f"3,4 {EIGHTY_EIGHT} 2", f"3,4 {EIGHTY_EIGHT}", f"3, 4 {EIGHTY_EIGHT} 1"),
    ],
    "imported_test": [
        f"3,4 {EIGHTY_EIGHT} 0",
        f"3,4 {EIGHTY_EIGHT} x",
        f"3-4 {EIGHTY_EIGHT} 0",
        "# header",
    ],
    "unknown": ["1 1:1"],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    feed_lines = [
        (feed, feed + rng.choice("12"), line)
        for feed, lines in FEED_LINES.items()
        for line in lines
    ]
    example_lines = [
        (layout, line) for layout, lines in EXAMPLE_LINES.items() for line in lines
    ]
    whitespace_texts = ["a b\tc  a\xa0b\x0bc\fA\r\nb\tc", "𠀀𠀀 𠀀𠀀 end. end", " \n "]
    return {
        "behavior_log": _generate_behavior_log(rng),
        "item_catalog": [
            (item, rng.choice([None, "", "", "dr5r", " "]), rng.choice([None, 1]))
            for item in [*ITEMS[:-3], *[100] * 20, 999]
        ],
        "excluded_users": [(None,), (10,), (10,), (-7,), (12345,)],
        "news_visits": _generate_news_visits(rng),
        "region_terms": [
            ("北京", 11),
            ("北京大学", 2),
            ("西安", 3),
            ("安徽", 3),
            ("山西", 30),
            ("", 5),
            ("𠀁", 0),
            (".", 9),
        ],
        "lexicon": [
            *(
                (word, "n", False)
                for word in (
                    "北京",
                    "北京",
                    "北京大学",
                    "大学生",
                    "生在",
                    "西安",
                    "山西",
                    "安徽",
                    "𠀀𠀁",
                )
            ),
            *(
                (word, "m", False)
                for word in (
                    "",
                    "a",
                    "12",
                    "3.5%",
                    "2014",
                    "\x7f删",
                    "μ",
                    " ",
                    "é",
                    "Spark",
                    "乙丙甲",
                )
            ),
            *(
                ("南京", None, False),
                ("的", "uj", False),
                ("了", "v", True),
                ("河北", "n", False),
                ("河北", "d", False),
            ),
        ],
        "movie_ratings": [
            (rng.choice(USERS), movie, rng.choice(RATINGS), rng.randint(-50, 50))
            for movie in [*[0, 100] * 1_700, *ITEMS * 8]
        ],
        "movies": [
            (movie, rng.choice([None, "Up (1999)", "Down (2001)"]), rng.choice(GENRES))
            for movie in [*ITEMS[1:], 999]
        ],
        "matrix_entries": [
            (
                rng.choice([0, 1, 2, 7, 8, 2**40]),
                rng.choice([-1, 0, 1, 3, 4]),
                rng.choice(ENTRIES),
            )
            for _ in range(80)
        ]
        + [(99, 9, INFINITY), (98, 0, 0.0)],
        "cell_puts": [
            (
                seq,
                key,
                rng.choice(["state", "state", "details"]),
                rng.choice([None, "", "", "q"]),
                value,
            )
            for seq in rng.sample(range(-200, 200), 150)
            for key in [
                rng.choice(["3z", "4", "4 ", "5", "7", "9", "B", "b𠀀", "c", "", "é"])
            ]
            for value in [rng.choice(["live", "live", "live", "Live", "live ", ""])]
        ],
        "landing_lines": [(line_id, *line) for line_id, line in enumerate(feed_lines)],
        "example_lines": [
            (line_id, *line) for line_id, line in enumerate(example_lines)
        ],
        "documents": list(enumerate([*TEXTS, *TEXTS[4:7], *whitespace_texts])),
    }


def _sample_skewed_pair(rng: random.Random) -> tuple[int, int]:
    """Sample a (user, item) pair, skewed so that user 1 and item 100 each appear in over a third of the rows."""
    return rng.choice([1, *rng.choices(USERS, k=2)]), rng.choice(
        [100, *rng.choices(ITEMS, k=2)]
    )


def _generate_behavior_log(rng: random.Random) -> list[tuple]:
    """Generate events concentrated on window boundary dates, with some exactly 64 days apart or before 1970."""
    days_back = [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        3,
        4,
        6,
        6,
        7,
        8,
        9,
        14,
        15,
        16,
        22,
        23,
        29,
        30,
        31,
        65,
        -1,
        17_000,
    ]
    rows = []
    for _ in range(1_200):
        day = datetime(2014, 12, 18) - timedelta(rng.choice(days_back))
        event_time = day + timedelta(
            hours=rng.choice([0, 9, 23]), minutes=rng.choice([0, 0, 59])
        )
        user, item = _sample_skewed_pair(rng)
        has_geohash = rng.random() < 0.06
        geohash = (
            "".join(rng.choices("9qQ𠀀", k=rng.randint(1, 5)))
            if has_geohash
            else rng.choice([None, ""])
        )
        event = (
            user,
            item,
            rng.choice([1, 1, 1, 1, 2, 3, 3, 4, 0, 5]),
            geohash,
            rng.choice([None, *range(6)]),
            event_time,
        )
        rows += [event] * rng.choice([1, 1, 2])

    # Users 30 and 31 purchase on the promotion day and then add to cart; only user 31 purchases again on a later day.
    for user in (30, 31):
        actions = [(4, 12), (1, 13), (3, 13), (3, 18)] + [(4, 15)] * (user == 31)
        rows += [
            (user, 101, behavior, None, 1, datetime(2014, 12, day))
            for behavior, day in actions
        ]
    # One purchase per 1,024 clicks produces a rounding tie in the tenth decimal place.
    rows += [
        (32, 101, behavior, None, 1, datetime(2014, 12, 1))
        for behavior in [4] + [1] * 1_024
    ]
    rows += [
        (33, 555, 0, "lone", None, datetime(2014, 12, 1)),
        (34, 100, 1, None, 1, datetime(2014, 3, 9, 2, 30)),
    ]
    return rows


def _generate_news_visits(rng: random.Random) -> list[tuple]:
    offsets = [
        -SECONDS_PER_DAY + 1,
        -1,
        0,
        1,
        9_000,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
        3 * SECONDS_PER_DAY,
        50 * SECONDS_PER_DAY,
        50 * SECONDS_PER_DAY + 1,
    ]
    visits = [(*_sample_skewed_pair(rng), rng.choice(offsets)) for _ in range(160)]
    visits += (
        [(1, article, 0) for article in ITEMS]
        + [(40, 100, 0)]
        + [(10, 101, -SECONDS_PER_DAY)] * 12
    )
    return [
        (
            seq,
            user,
            article,
            MIDNIGHT_EPOCH_SECONDS + offset,
            rng.choice(TEXTS[:-1]),
            rng.choice(TEXTS),
            rng.choice(PUBLISH_TIME_STRINGS),
        )
        for seq, (user, article, offset) in zip(
            rng.sample(range(-500, 500), len(visits)), visits
        )
    ]
