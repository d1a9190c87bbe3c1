"""Pure-Python reference implementations for verifying the Spark text, hashing and CSV logic."""

import math
import re
import struct
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from tests.plain_stemmer import stem
from tests.support import read_rows

HEADER = (
    "_unit_id,_golden,gender,gender:confidence,description,fav_number,gender_gold,link_color,name,"
    "retweet_count,sidebar_color,text"
)
EMOTICON = re.compile(
    r"(:\w+:|<[/\\]?3|\D[-^]?[:;=]|[:;=B8][-^]?[3DOPp@$*\\)(/|])(?=[\s!.?]|[\x85\u2028\u2029]?\Z)",
    re.ASCII,
)
SLOT_OFFSETS = {"text": 0, "description": 1000, "emoticon": 2001}
NUMBER_FIELDS = {
    "_unit_id": 64,
    "gender:confidence": None,
    "retweet_count": 32,
    "fav_number": 32,
}


def is_trusted(row):
    has_valid_label = "male" in (row["gender"] or "") or "brand" in (
        row["gender"] or ""
    )
    return row["gender_confidence"] == 1 and has_valid_label and has_text_fields(row)


def has_text_fields(row):
    return row["text"] is not None and row["description"] is not None


def trusted(tables):
    return list(filter(is_trusted, read_rows(tables, "profile_posts")))


def feed(tables):
    return list(
        {row["post_id"]: row for row in read_rows(tables, "post_feed")}.values()
    )


def load_stop_words(tables):
    return {row["word"].lower() for row in read_rows(tables, "stop_words")}


def cleaned(row, field):
    if field == "merged":
        return "".join(
            cleaned(row, part) for part in ("text", "description", "emoticon")
        )
    if field == "description":
        text = re.sub("[^ 'a-zA-Z0-9,.?!]", "", row["description"] or "")
    else:
        text = re.sub("<[^>]*>", "", row["text"] or "")
    if field == "emoticon":
        return match[1] if (match := EMOTICON.search(text)) else ""
    return re.sub("[^A-Za-z0-9_]", " ", text).lower()


def split(text):
    tokens = re.split(r"[ \t\n\v\f\r]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def words(row, field, stop_words=()):
    return [word for word in cleaned(row, field).split() if word not in stop_words]


def terms(row, field, stop_words):
    tokens = split(cleaned(row, field))
    if field == "merged":
        return [term for term in map(stem, tokens) if term not in stop_words]
    return (
        tokens
        if field == "emoticon"
        else [stem(token) for token in tokens if token not in stop_words]
    )


@cache
def murmur3(term):
    """Return the MurmurHash3 x86_32 hash (seed 42) as a signed integer."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> (32 - bits)) & mask

    def mix_block(block):
        return (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )

    data, state = term.encode(), 42
    tail_start = len(data) // 4 * 4
    for i in range(0, tail_start, 4):
        state = (
            rotate_left(state ^ mix_block(data[i : i + 4]), 13) * 5 + 0xE6546B64
        ) & mask
    state ^= mix_block(data[tail_start:]) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return struct.unpack("i", struct.pack("I", state))[0]


def count_hash_buckets(row, field, stop_words, n_buckets=1000):
    return Counter(murmur3(term) % n_buckets for term in terms(row, field, stop_words))


def idf(doc_freq, n_docs):
    return math.log((n_docs + 1) / (doc_freq + 1))


def document_frequencies(documents):
    return Counter(term for document in documents for term in set(document))


def features(rows, stop_words):
    """Return each row's sparse feature vector as a dict of non-zero weights keyed by index."""
    term_freqs = [
        {
            offset + bucket: tf
            for field, offset in SLOT_OFFSETS.items()
            for bucket, tf in count_hash_buckets(row, field, stop_words).items()
        }
        for row in rows
    ]
    doc_freqs = document_frequencies(term_freqs)
    vectors = [
        {index: tf * idf(doc_freqs[index], len(rows)) for index, tf in counts.items()}
        | {2000: row["retweet_count"], 3001: row["fav_number"]}
        for row, counts in zip(rows, term_freqs)
    ]
    return [{index: float(w) for index, w in vector.items() if w} for vector in vectors]


def most_frequent(counts):
    return min(counts, key=lambda value: (-counts[value], value))


def summarize_term_counts(counts):
    return (
        len(counts),
        counts.total(),
        most_frequent(counts),
        max(counts.values()) / counts.total(),
    )


def gini_gain(left, parent):
    def impurity(counts):
        total = counts.total()
        return 1 - sum((n / total) ** 2 for n in counts.values())

    children = (left, parent - left)
    return (
        impurity(parent)
        - sum(impurity(c) * c.total() for c in children) / parent.total()
    )


def account_label_match_rate(rows, tables):
    """Return prediction accuracy over accounts whose trusted posts all have the same label."""
    labels = defaultdict(set)
    for post in trusted(tables):
        labels[post["name"]].add(post["gender"])
    matches = [
        row.predicted_gender in labels[row.name]
        for row in rows
        if len(labels[row.name]) == 1
    ]
    return sum(matches) / len(matches)


def csv_fields(record):
    """Split a CSV record into fields, with None for empty ones. Return None on invalid quoting."""
    values, remaining = [], record + ","
    while remaining:
        match = re.match(r'"((?:[^"]|"")*)",|([^",\r\n]*),', remaining)
        if not match:
            return None
        values.append((match[1] or "").replace('""', '"') or match[2] or None)
        remaining = remaining[match.end() :]
    return values


def parse_csv_number(value, bits):
    """Parse an integer of width `bits`, or a float32 if `bits` is None. Return None if invalid."""
    pattern = r"[0-9]+" if bits else r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if not re.fullmatch(f" *[+-]?{pattern} *", value or ""):
        return None
    if bits:
        return (
            int(value) if -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1) else None
        )
    return float(np.float32(value)) if abs(float(value)) < 3.4028235e38 else None


def read_csv_records(tables):
    """Return the archived records with their parsed `fields`, skipping headers and blanks."""
    return [
        {**row, "fields": csv_fields(row["raw_record"])}
        for row in read_rows(tables, "export_records")
        if row["raw_record"] != HEADER and row["raw_record"].strip(" ")
    ]


def parse_csv_row(fields):
    row = dict(zip(HEADER.split(","), fields + [None] * 12))
    row.update(
        {
            name: parse_csv_number(row[name], bits)
            for name, bits in NUMBER_FIELDS.items()
        }
    )
    return {
        **row,
        "unit_id": row["_unit_id"],
        "gender_confidence": row["gender:confidence"],
    }


def export(tables, drop_malformed=False):
    records = [row["fields"] for row in read_csv_records(tables) if row["fields"]]
    return [
        parse_csv_row(fields)
        for fields in records
        if len(fields) == 12 or not drop_malformed
    ]
