"""Test stemming memory usage on synthetic batches with very many or very long distinct words."""

import tracemalloc

import pyarrow as pa
import pytest

from profilelens.functions import stemming


@pytest.mark.parametrize(
    ("n_batches", "n_words", "length"),
    [(1, 800_000, 0), (20, 1_000, 2_000)],
    ids=["many", "long"],
)
def test_peak_memory_is_bounded_for_large_vocabulary(
    monkeypatch, n_batches, n_words, length
):
    # Run the UDF in-process instead of on a Spark worker so tracemalloc can measure it.
    monkeypatch.setattr(
        stemming.F, "arrow_udf", lambda data_type: lambda function: function
    )
    monkeypatch.setattr(stemming, "stem", lambda word: word[:-1])
    stem_cache = stemming._KnownStems()
    monkeypatch.setattr(stemming, "_KnownStems", lambda: stem_cache)

    def generate_batches(suffix):
        for batch_id in range(n_batches):
            words = [f"{'a' * length}{batch_id}x{n}{suffix}" for n in range(n_words)]
            yield pa.array([words, None, []])

    input_batches = list(generate_batches("s"))
    expected = list(generate_batches(""))
    tracemalloc.start()
    try:
        actual = list(map(stemming.stem_tokens, input_batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == expected
    assert peak_bytes < 32 << 20
