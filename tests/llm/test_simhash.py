import random

import pytest
import xxhash

from profilelens.llm.simhash import (
    count_neighbours,
    fingerprint_documents,
    find_near_pairs,
)
from profilelens.sources.tables import create_small_dataframe
from tests.llm import made_up
from tests.support import assert_rows, get_physical_plan


def signed(bits):
    return bits - (bits >> 63 << 64)


def plain_fingerprint(text):
    terms = set(made_up.words(text.lower()))
    votes = [
        (xxhash.xxh64_intdigest(term.encode(), 42), min(len(term), 16))
        for term in terms
    ]
    totals = [
        sum(weight if h >> bit & 1 else -weight for h, weight in votes)
        for bit in range(64)
    ]
    return signed(sum(1 << bit for bit, total in enumerate(totals) if total > 0))


def test_fingerprints_match_reference_simhash(docs, texts, capsys):
    fingerprints_df = fingerprint_documents(docs)
    assert_rows(fingerprints_df, zip(texts, map(plain_fingerprint, texts.values())))
    assert "Python" not in get_physical_plan(fingerprints_df, capsys)


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, 6), (2, 3)])
def test_block_index_matches_brute_force_hamming_search(spark, radius, n_blocks):
    rng = random.Random(4)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(300)
    ]
    hashes = [rng.choice(centres) ^ mask for mask in flip_masks]
    fingerprints_df = create_small_dataframe(
        spark, enumerate(map(signed, hashes)), "doc_id bigint, fingerprint bigint"
    )
    neighbours = [
        [n for n, b in enumerate(hashes) if (a ^ b).bit_count() <= radius]
        for a in hashes
    ]

    counts_df = count_neighbours(fingerprints_df, radius, n_blocks, tile_size=8).drop(
        "fingerprint"
    )
    assert_rows(
        counts_df, [(n, len(ids) - 1, ids[0]) for n, ids in enumerate(neighbours)]
    )
    canonical_ids = set(map(hashes.index, hashes))
    pairs = [
        (a, b)
        for a in canonical_ids
        for b in canonical_ids.intersection(neighbours[a])
        if a < b
    ]
    expected = [(a, b, (hashes[a] ^ hashes[b]).bit_count()) for a, b in pairs]
    assert_rows(
        find_near_pairs(fingerprints_df, radius, n_blocks, tile_size=8), expected
    )


def test_default_settings_detect_near_duplicates(frame_of):
    # Four edits in 200 words keep the Jaccard similarity of the 5-word shingle sets above 0.8.
    rng = random.Random(5)
    originals = [made_up.generate_text(rng, 200) for _ in range(100)]
    texts = originals + [made_up.apply_random_edits(rng, text, 4) for text in originals]
    fingerprints_df = fingerprint_documents(
        frame_of([made_up.make_document(*row) for row in enumerate(texts)])
    )
    rows = sorted(count_neighbours(fingerprints_df).drop("fingerprint").collect())
    assert sum(row.first_near_id == row.doc_id - 100 for row in rows) >= 90

    hashes = [plain_fingerprint(text) % 2**64 for text in texts]
    neighbours = [
        [n for n, b in enumerate(hashes) if (a ^ b).bit_count() <= 8] for a in hashes
    ]
    assert rows == [(n, len(ids) - 1, ids[0]) for n, ids in enumerate(neighbours)]


def test_empty_input(no_docs):
    assert count_neighbours(fingerprint_documents(no_docs)).collect() == []
