"""Edge-case test documents. All texts are synthetic, and some are intentionally malformed."""

import random
import re

import pyarrow as pa

from profilelens.llm.documents import COLUMNS

ARROW_SCHEMA = pa.schema(zip(COLUMNS, [pa.int64(), *[pa.string()] * 3, pa.int64()]))

# Syllables for three synthetic languages, which also share a few short words.
SYLLABLES = {
    "aa": "ka ki ko ta ti to ma mi mo ra ri".split(),
    "bb": "sch ung ber ein ach lich keit zu pf öl".split(),
    "cc": "eau ment oi qué ç elle aux ier tion è".split(),
}
SHARED_WORDS = ["a", "in", "de"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "123 456 !!!",
    "x",
    "One two",
    "ONE\tTWO\n",
    "one two three",
    "nul\x00byte nul",
    "non\xa0breaking space \x1c\x85",
    "\N{GRINNING FACE}" * 60,
    "日本語のテキスト" * 12,
    "İstanbul ΟΔΟΣ é ́e",
    "<|endoftext|> It's 1,5%",
    "é" * 49,
    "z" * 3000,
    "ab " * 200,
    "a line\n\na line\n \n \na line\r\nb #*$%&|<>",
]
# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    lang_pred score spans fingerprint term weight hash words lines n_words group kept distance topic
    n_tokens cell probability sampled salt n_salts n_rows task last bucket positions repeats ids
    start length offset range place shard size shared class component_id other_id digest rest
    """.split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, n_words, lang="aa"):
    def generate_word():
        if rng.random() < 0.1:
            return rng.choice(SHARED_WORDS)
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ".\n"]) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    edited_words = words(text)
    for _ in range(n_edits):
        i = rng.randrange(len(edited_words))
        edited_words[i : i + 1] = rng.choice(
            [[], ["the"], [f"new{rng.randrange(999)}"]]
        )
    return " ".join(edited_words)


def make_document(doc_id, text, lang="aa", source="web"):
    return dict(
        zip(COLUMNS, (doc_id, text, lang, source, None if text is None else len(text)))
    )


def make_edge_case_rows():
    """Build rows with unusual and very long texts, duplicate texts, passages and ids, and nulls."""
    rng = random.Random(3)
    labelled = [
        (generate_text(rng, rng.randint(12, 120), lang), lang)
        for lang in [*SYLLABLES] * 25
    ]
    original = generate_text(rng, 90, "bb")
    passage = generate_text(rng, 55, "cc")
    labelled += [(original, "bb")] * 50
    labelled += [(apply_random_edits(rng, original, n % 6), "bb") for n in range(45)]
    labelled += [
        (generate_text(rng, n, "cc") + passage + generate_text(rng, 9, "cc"), "cc")
        for n in range(22)
    ]
    labelled += [(text, None) for text in EDGE_CASE_TEXTS * 2]
    labelled += [(generate_text(rng, 25_000) + passage, "aa")]

    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 2**40), len(labelled) - 3), 0]
    rows = [
        make_document(doc_id, text, lang, rng.choice(["web", "web", "books", "", None]))
        for doc_id, (text, lang) in zip(ids, labelled)
    ]
    rows += [rows[5]] * 3 + [{**rows[7], "text": None}, {**rows[9], "doc_id": None}]
    rows.append(dict.fromkeys(COLUMNS))
    return rng.sample(rows, len(rows))


def texts_by_id(rows):
    """Deduplicate rows as the operators should: one text per non-null id, sorted by id."""
    return dict(
        sorted((r["doc_id"], r["text"] or "") for r in rows if r["doc_id"] is not None)
    )
