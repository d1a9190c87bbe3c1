"""Edge-case test data. All posts, accounts and corrupted records are synthetic."""

import random
from datetime import datetime, timedelta

from profilelens.sources.records import HEADER

TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\t\n",
    "!!!",
    " a, b!",
    "Hi :D",
    "note: this",
    "9: z",
    "<3>",
    ":) :D",
    "12:30 :P.",
    "I <3 you > me :D",
    "a < b <b>bold\n</b> <<<",
    "<a\nhref>x</a>&lt;",
    "x :smile: y",
    "a\t: b",
    "a\n; b",
    "so\x0b= it",
    "\N{GRINNING FACE}: hi",
    "ok :-(\r\n",
    "(: 8D! B)",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}: yes",
    "A\N{GREEK CAPITAL LETTER SIGMA}: b",
    "bye :)\N{LINE SEPARATOR}",
    "bye :)\N{LINE SEPARATOR}x",
    "snake_case Big-fan",
    "\N{KELVIN SIGN}elvin caf\xe9 e\N{COMBINING ACUTE ACCENT}",
    "The  cat don't sit, cat",
    "very others running ponies skies",
    "'s: x",
    "it's': y",
    "nul\x00byte",
    'say "hi", \\"ho\\"',
    "${spark.master} `tick`",
    "#hash",
    "z" * 3000 + "ing",
    "word " * 4000 + "end",
]
WORDS = {
    "female": "garden hoping generously dying news poem",
    "male": "engine hoped running sky ties rally",
    "brand": "offers deals launching stores weekly news",
}
EDGE_CASE_LABELS = [
    None,
    "",
    "unknown",
    "Male",
    "BRAND",
    "Female",
    " male",
    "brand?",
    "male's \\",
    "\N{GRINNING FACE}male",
]
EDGE_CASE_CONFIDENCES = [
    None,
    0.0,
    0.25,
    0.5,
    0.9999,
    100.0,
    -1.0,
    float("nan"),
    float("inf"),
]
EDGE_CASE_COUNTS = [None, -1, 0, 2**31 - 1, -(2**31), 65_535, 65_536]
STOP_WORDS = [
    "The",
    "the",
    "don",
    "t",
    "very",
    "other",
    "a",
    "it's",
    " to ",
    "back\\slash",
    "${x}",
]
EDGE_CASE_NUMBERS = [
    "",
    " 17 ",
    "+5",
    "-0",
    "007",
    "n/a",
    "1,204",
    "1.2k",
    "1.0",
    "9999999999",
    "1e3",
    "\t3",
    "3\n",
    "\u0663",
    "NaN",
    "1f",
    "9223372036854775808",
    " ",
    "1e39",
    ".5",
    "1.",
    "10e-1",
    "1.00000001",
]
EDGE_CASE_RECORDS = [
    "",
    "   ",
    "\t",
    ",",
    '""',
    '" "',
    HEADER,
    HEADER + ",",
    " " + HEADER,
    "#1,2",
    "," * 11,
    ",".join(f'"{name}"' for name in HEADER.split(",")),
    ",".join(['""'] * 12),
    "7,TRUE,male",
    '1,a"b,c',
    '1,"open',
    '1,"a"b,c',
    "1,a\nb",
    "1,a\rb",
    '1, "a",b',
    '"' * 3,
    '"' * 4,
    "," * 12,
    "," * 30_000,
]
START_TIME = datetime(2024, 3, 1)


def post(
    unit_id, gender="male", text="some text", description="some profile", **overrides
):
    """Build a post row whose default values pass the trusted-post filter."""
    fields = {
        "unit_id": unit_id,
        "gender": gender,
        "text": text,
        "description": description,
    }
    return {"gender_confidence": 1.0, **fields, **overrides}


def make_edge_case_tables():
    rng = random.Random(7)
    posts = [_make_post(rng, 2**33 + 3 * i) for i in range(260)]
    posts += [post(-i, "female", text, TEXTS[-i]) for i, text in enumerate(TEXTS)]
    # Add data skew: a third of the rows share the same account and text.
    posts += [
        post(i, "brand", "Daily deals! :)", "A store", name="big")
        for i in range(1, 150)
    ]
    unit_ids = [row["unit_id"] for row in posts] + [404, 405]

    feed = [
        {
            **_make_post(rng, 0),
            "post_id": i,
            "posted_at": _maybe_null(rng, _random_timestamp(rng)),
        }
        | {"received_at": _random_timestamp(rng)}
        for i in range(120)
    ]
    judgments = [
        {
            "judgment_id": i,
            "unit_id": 1 if i % 3 == 0 else rng.choice(unit_ids),
            "panel": rng.choice(["a", "b", ""]),
            "guess": rng.choice([*WORDS, *WORDS, *EDGE_CASE_LABELS[:4]]),
            "judged_at": _random_timestamp(rng),
        }
        for i in range(600)
    ]
    updates = [
        {
            "update_id": i,
            "unit_id": rng.choice(unit_ids[-40:]),
            "gender": rng.choice([*WORDS, None]),
            "gender_confidence": rng.choice([1.0, 0.5, None]),
            "withdrawn": rng.random() < 0.3,
            "judged_at": START_TIME + timedelta(days=rng.randrange(3)),
        }
        for i in range(100)
    ]
    records = [_make_csv_record(rng, i) for i in range(240)] + EDGE_CASE_RECORDS
    records += records[:30]
    return {
        "profile_posts": posts,
        "post_feed": _with_duplicates(rng, feed),
        "judgments": _with_duplicates(rng, judgments),
        "label_updates": _with_duplicates(rng, updates),
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "export_records": [
            {"record_id": i, "file_name": f"part {i // 60}.csv", "raw_record": record}
            for i, record in enumerate(records)
        ],
    }


def _make_post(rng, unit_id):
    label = rng.choice(list(WORDS))

    def generate_text():
        if rng.random() < 0.25:
            return rng.choice(TEXTS[:-1])
        words = f"{WORDS[label]} {' '.join(WORDS.values())} the very :) rare{rng.randrange(99)}"
        return " ".join(rng.choices(words.split(), k=rng.randrange(1, 9)))

    def maybe_edge_case(value, edge_cases):
        return value if rng.random() < 0.8 else rng.choice(edge_cases)

    return {
        "unit_id": unit_id,
        "golden": rng.choice([True, False, None]),
        "gender": maybe_edge_case(label, EDGE_CASE_LABELS),
        "gender_confidence": maybe_edge_case(1.0, EDGE_CASE_CONFIDENCES),
        "gender_gold": rng.choice([label, "male\nfemale", None]),
        "name": _maybe_null(rng, f"user{rng.randrange(60)}"),
        "description": generate_text(),
        "text": generate_text(),
        "retweet_count": maybe_edge_case(rng.randrange(3), EDGE_CASE_COUNTS),
        "fav_number": maybe_edge_case(
            rng.randrange(50 if label == "brand" else 200_000), EDGE_CASE_COUNTS
        ),
        "link_color": rng.choice(["0", "2.20E+05", "FFFFFF", "\U0001f600", "\uff21"]),
    }


def _make_csv_record(rng, index):
    row = _make_post(rng, index)
    row.update(
        {"_unit_id": index, "_golden": row["golden"], "gender:confidence": "1.0000"}
    )
    if index >= 120:
        corrupt_col = rng.choice(
            ["_unit_id", "gender:confidence", "retweet_count", "fav_number"]
        )
        row[corrupt_col] = EDGE_CASE_NUMBERS[index % len(EDGE_CASE_NUMBERS)]
    values = [
        "" if row.get(name) is None else str(row[name]) for name in HEADER.split(",")
    ]
    values = rng.choice([values] * 8 + [values[:-2], [*values, "extra"]])

    def quote_field(value):
        should_quote = index % 5 == 0 or any(char in value for char in '",\r\n')
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    return ",".join(map(quote_field, values))


def _random_timestamp(rng):
    return START_TIME + timedelta(
        days=rng.randrange(6), microseconds=rng.choice([-1, 0, 10**10])
    )


def _maybe_null(rng, value):
    return value if rng.random() < 0.9 else None


def _with_duplicates(rng, rows):
    """Add duplicates and shuffle the rows; one row makes up about a third of the result."""
    rows = rows + rows[::7] + [rows[1]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))
