import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from profilelens.functions import cleaning
from profilelens.functions.stemming import stem, stem_tokens
from profilelens.functions.tokens import count_tokens, remove_tokens, tokenize
from profilelens.operators.terms import SEPARATE_FIELDS, TermRecipe
from profilelens.plans import text as queries
from profilelens.sources.tables import create_small_dataframe
from tests import made_up, plain, plain_stemmer
from tests.support import assert_rows

# word:stem pairs taken from the algorithm's specification and sample vocabulary.
KNOWN_STEMS = """
    running:run hoping:hope hopping:hop ponies:poni ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi
    generously:generous generate:generat communism:communism skies:sky dying:die news:news
    innings:inning proceeds:proceed agreed:agre feed:feed luxuriated:luxuri cry:cri by:by say:say
    consign:consign consignment:consign consistency:consist consistently:consist consolation:consol
    consolatory:consolatori consolidating:consolid consolingly:consol conspicuously:conspicu
    conspiracy:conspiraci conspirator:conspir constable:constabl constancy:constanc
    knackeries:knackeri kneaded:knead kneeling:kneel knightly:knight knitting:knit knives:knive
    knocker:knocker
"""


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(spark, enumerate(values), f"at int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("at", column_fn(F.col("value"))).collect())
    ]


@pytest.mark.parametrize("pair", KNOWN_STEMS.split())
def test_known_stems(pair):
    word, expected = pair.split(":")
    assert stem(word) == plain_stemmer.stem(word) == expected


SUFFIXES = [*plain_stemmer.STEP_2, *plain_stemmer.STEP_3, *plain_stemmer.STEP_4]
SUFFIXES += "s 's ' ies ied sses eed eedly ed edly ing ingly y e l ll".split()


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(["", "", "", "gener", "commun", "arsen", "'", "y"]),
    st.text("aeiyybtlswx9_:", max_size=6),
    st.lists(st.sampled_from(SUFFIXES), max_size=3),
)
def test_stemmer_matches_reference_implementation(prefix, middle, suffixes):
    word = prefix + middle + "".join(suffixes)
    assert stem(word) == plain_stemmer.stem(word)


def test_stemming_preserves_nulls_order_and_empty_tokens_across_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    token_lists = [
        None,
        [],
        [""],
        ["ponies", "", "ran", "ponies"],
        None,
        None,
        ["dying"],
    ] * 9
    expected = [tokens and list(map(stem, tokens)) for tokens in token_lists]
    assert evaluate(spark, stem_tokens, token_lists, "array<string>") == expected


def test_first_emoticon(spark):
    cases = {
        "note: this": "e:",
        "hi :) there": ":)",
        "a :smile: b": ":smile:",
        "(: x": "(:",
        "8D!": "8D",
        "xB) y": "B)",
        "end=": "d=",
        "a;\n": "a;",
        "12:30 :P.": ":P",
        "9: z": "",
        "<3>": "",
        ":) :D": ":)",
        "\U0001f600: x": "\U0001f600:",
        None: None,
    }
    assert evaluate(spark, cleaning.first_emoticon, cases) == list(cases.values())


def test_optimized_emoticon_search_matches_reference_regex(spark):
    rng = random.Random(9)
    alphabet = "aaab  9:;=<3B8D-^)!\n\N{GRINNING FACE}"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(20_000)]
    texts += ["a" * 500_000 + "B" + "b" * 500_000 + "-: c"]
    expected = [
        match[1] if (match := plain.EMOTICON.search(text)) else "" for text in texts
    ]
    assert evaluate(spark, cleaning.first_emoticon, texts) == expected


def test_long_run_of_unclosed_tags_is_preserved(spark):
    text = "<b>" + "<" * 1_000_000
    assert evaluate(spark, cleaning.strip_tags, [text]) == [text[3:]]
    assert evaluate(spark, cleaning.count_tags, [text]) == [1]


def test_tokenization_and_stop_word_removal_match_spark_ml(spark):
    combinations = itertools.product(
        ["", " ", "\t", "The", "don't", "\u00a0", "\x0b"], repeat=4
    )
    texts = {"".join(parts) for parts in combinations} | set(made_up.TEXTS) - {None}
    df = create_small_dataframe(spark, zip(texts), "text string")
    remover = StopWordsRemover(inputCol="tokens", outputCol="kept")
    df = remover.transform(Tokenizer(inputCol="text", outputCol="tokens").transform(df))
    tokens = tokenize(F.col("text"))
    result_df = df.select("text", tokens, remove_tokens(tokens, remover.getStopWords()))
    assert_rows(result_df, df.collect())


def test_count_tokens_per_row(spark):
    rng = random.Random(1)
    token_lists = [
        rng.choices(["", "a", "b", "ab"], k=rng.randrange(8)) for _ in range(60)
    ]
    expected = [sorted(Counter(tokens).items()) for tokens in token_lists]
    assert evaluate(spark, count_tokens, [*token_lists, None], "array<string>") == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    ("options", "field", "expected"),
    [
        ({}, "text", ["note", "", "well", "made", "", "me"]),
        ({"stem_first": True}, "text", ["note", "", "veri", "well", "made", "", "me"]),
        ({"drop_empty": True}, "text", ["note", "well", "made", "me"]),
        ({"whitelist_text": True}, "text", ["note", "wellmad", "", "me"]),
        ({}, "emoticon", ["e:"]),
        ({"strict_emoticons": True}, "emoticon", [""]),
        ({"strict_emoticons": True, "emoticons_first": True}, "emoticon", ["<3"]),
        ({"drop_empty": True}, "merged", ["note", "well", "made", "mefane:"]),
        (
            {"drop_empty": True, "separator": " "},
            "merged",
            "note well made me fan e:".split(),
        ),
    ],
)
def test_term_extractor_options(spark, options, field, expected):
    posts = [("Note: very well-made <3 you > me", "Fan")]
    df = create_small_dataframe(spark, posts, "text string, description string")
    assert (
        df.select(TermRecipe(["very"], **options).terms(field)).first()[0] == expected
    )


def test_field_terms(spark, tables):
    stop_words = plain.load_stop_words(tables)
    expected = [
        (
            row["unit_id"],
            *(plain.terms(row, field, stop_words) for field in SEPARATE_FIELDS),
        )
        for row in plain.trusted(tables)
    ]
    assert_rows(queries.field_terms(spark, tables), expected)


def test_merged_terms(spark, tables):
    stop_words = plain.load_stop_words(tables)
    expected = [
        (row["unit_id"], plain.terms(row, "merged", stop_words))
        for row in plain.trusted(tables)
    ]
    assert_rows(queries.merged_terms(spark, tables), expected)
