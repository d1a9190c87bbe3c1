import json
import os
import zlib
from itertools import accumulate, groupby, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from profilelens.llm import queries, tokenizing
from profilelens.llm.documents import read_documents
from profilelens.llm.packing import (
    assemble_sequences,
    hilbert_keys,
    pack_in_hilbert_order,
)
from profilelens.llm.token_store import TokenStore, write_token_store
from profilelens.llm.tokenizing import Encoder, ids_to_binary
from tests.support import assert_rows, read_rows


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text(" \t\n\x1c\x85\xa0'sΣé.1"), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, id_bytes, batch):
    assert ids_to_binary(*encoder.encode(pa.array(batch))).to_pylist() == list(
        map(id_bytes, batch)
    )


def test_words_with_accents_or_punctuation_use_fast_path(encoder, monkeypatch):
    # Synthetic words: each Latin letter in each position, and each punctuation mark as a suffix.
    letters = [c for c in map(chr, range(0x180)) if c.isalpha() and c != "İ"]
    words = [
        template.format(c)
        for c in letters
        for template in ("{}", "{}ber", "ca{}on", "Caf{}.")
    ]
    words += [
        word + punct
        for word in ("word", "Été")
        for punct in '!"#$%&()*+,-./:;=>?@[]^_`{|}~'
    ]
    tokenizer = Tokenizer.from_buffer(encoder.shared.value["definition"])
    cache = tokenizing._Memo(tokenizer, encoder.dtype)
    fallbacks = []
    monkeypatch.setattr(
        tokenizing, "_text_ids", lambda _, text: fallbacks.append(text) or []
    )
    ids, offsets = cache.encode(pa.array(words))
    assert fallbacks == []
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(st.lists(st.text("aSsßÉéİıŉµª×\u0301'<>|_\\*). "), min_size=1, max_size=20))
def test_unicode_and_punctuation_edge_cases_match_full_text_encoding(
    encoder, id_bytes, batch
):
    assert ids_to_binary(*encoder.encode(pa.array(batch))).to_pylist() == list(
        map(id_bytes, batch)
    )


def test_word_is_tokenized_once_regardless_of_case_and_punctuation(encoder):
    tokenizer = Tokenizer.from_buffer(encoder.shared.value["definition"])
    cache = tokenizing._Memo(tokenizer, encoder.dtype)
    cache.model = Mock(wraps=cache.model)
    # Two synthetic words, each with several case and punctuation variants.
    for text in (
        "Blorvish, blorvish Zwölbig.",
        "BLORVISH?! zwölbig blorvish). Zwölbig",
        "",
    ):
        ids, _ = cache.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert cache.model.tokenize.call_count == 2


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "two  words\n"
    ids, _ = Encoder.load(spark, path, end_id=50_256).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 50_256]


def test_token_store_supports_full_scan_and_id_lookup(
    spark, docs, texts, encoder, id_bytes, tmp_path
):
    write_token_store(docs, str(tmp_path), encoder, block_bytes=2_000)
    store = TokenStore.open(spark, str(tmp_path))
    encoded = zip(texts, map(id_bytes, texts.values()))
    expected = [(doc_id, len(ids) // 4, ids) for doc_id, ids in encoded]
    assert sorted(store.read().collect()) == expected
    assert sorted(store.fetch([*list(texts)[::17], 404]).collect()) == expected[::17]
    offsets = accumulate((n_tokens for _, n_tokens, _ in expected), initial=0)
    assert_rows(store.index().select("doc_id", "start"), zip(texts, offsets))

    # Intentionally corrupt the manifest so that hash validation fails.
    corrupt_dir = tmp_path / "other"
    corrupt_dir.mkdir()
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    (corrupt_dir / "manifest.json").write_text(
        json.dumps({**manifest, "dictionary": "AAAA"})
    )
    with pytest.raises(ValueError, match="does not match its hash"):
        TokenStore.open(spark, str(corrupt_dir))


def test_zstd_dictionary_improves_short_document_compression(
    spark, sample, encoder, tmp_path
):
    docs = read_documents(spark, sample)
    store = write_token_store(docs, str(tmp_path), encoder, 32_000, sample_docs=200)
    short_docs = (
        store.read()
        .join(store.index().drop("n_tokens"), "doc_id")
        .filter("n_tokens < 400")
    )
    rows = short_docs.collect()
    baseline = [
        zstandard.compress(np.frombuffer(r.ids, "<u4").astype("<u2").tobytes())
        for r in rows
    ]
    assert sum(row.n_bytes for row in rows) < 0.9 * sum(map(len, baseline))


def test_token_store_round_trip_checksums(spark, tiny, tiny_texts, id_bytes):
    ids = list(map(id_bytes, tiny_texts.values()))
    lengths = [len(encoded) // 4 for encoded in ids]
    expected = zip(
        tiny_texts, accumulate(lengths, initial=0), lengths, map(zlib.crc32, ids)
    )
    assert_rows(queries.token_store_round_trip(spark, tiny), expected)


@pytest.mark.parametrize(("n_dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packs_every_token_once_in_hilbert_order(docs, texts, encoder, id_bytes):
    packed_df = pack_in_hilbert_order(docs, encoder, length=128)
    chunks = sorted(packed_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    position = 0
    ids = {doc_id: id_bytes(text) for doc_id, text in texts.items()}
    for chunk in chunks:
        assert divmod(position, 128) == (chunk.sequence_id, chunk.offset)
        assert 0 < chunk.length <= 128 - chunk.offset
        assert 4 * chunk.doc_tokens == len(ids[chunk.doc_id])
        assert chunk.ids == ids[chunk.doc_id][4 * chunk.start :][: 4 * chunk.length]
        position += chunk.length

    order = [
        key for key, _ in groupby((chunk.curve_key, chunk.doc_id) for chunk in chunks)
    ]
    assert order == sorted(set(order)) and sorted(
        doc_id for _, doc_id in order
    ) == list(texts)
    assert len({(key, texts[doc_id]) for key, doc_id in order}) == len(
        set(texts.values())
    )

    sequences = sorted(assemble_sequences(packed_df, 128, pad_id=7).collect())
    padding = (7).to_bytes(4, "little") * (-position % 128)
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(ids[d] for _, d in order) + padding
    )
    assert sum(row.n_tokens for row in sequences) == position


def test_hilbert_order_improves_language_locality(spark, sample):
    chunks = queries.hilbert_packing(spark, sample).filter("start = 0").collect()
    languages = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}

    def count_lang_runs(doc_ids):
        return len(list(groupby(map(languages.get, doc_ids))))

    order = [
        row.doc_id
        for row in sorted(chunks, key=lambda row: (row.sequence_id, row.offset))
    ]
    assert len(order) == len(languages) and count_lang_runs(
        order
    ) < 0.8 * count_lang_runs(languages)


def test_empty_input(no_docs, encoder, tmp_path):
    assert pack_in_hilbert_order(no_docs, encoder).collect() == []
    store = write_token_store(no_docs, str(tmp_path), encoder)
    assert store.read().collect() == store.index().collect() == []
