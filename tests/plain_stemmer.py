"""Pure-Python reference implementation of the Porter2 stemmer, used to verify the Spark version."""

VOWELS = "aeiouy"
EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
STOP_AFTER_1A = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4 = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()


def _find_region_start(word, start):
    for i in range(start + 1, len(word)):
        if word[i] not in VOWELS and word[i - 1] in VOWELS:
            return i + 1
    return len(word)


def _split_suffix(word, suffixes):
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word[: len(word) - len(suffix)], suffix


def _has_vowel(part):
    return any(letter in VOWELS for letter in part)


def _ends_in_short_syllable(part):
    if len(part) == 2:
        return part[0] in VOWELS and part[1] not in VOWELS
    return (
        len(part) > 2
        and part[-3] not in VOWELS
        and part[-2] in VOWELS
        and part[-1] not in VOWELS + "wxY"
    )


def _step_1a(word):
    word, _ = _split_suffix(word, ["'", "'s", "'s'"])
    base, suffix = _split_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and _has_vowel(base[:-1]) else word


def _step_1b(word, r1):
    base, suffix = _split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1 else word
    if not suffix or not _has_vowel(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
        return base[:-1]
    return base + "e" if len(base) == r1 and _ends_in_short_syllable(base) else base


def stem(word):
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    if len(word) <= 2:
        return word
    letters = list(word.removeprefix("'"))
    for i, letter in enumerate(letters):
        if letter == "y" and (i == 0 or letters[i - 1] in VOWELS):
            letters[i] = "Y"
    word = "".join(letters)
    prefixes = [
        prefix for prefix in ("gener", "commun", "arsen") if word.startswith(prefix)
    ]
    r1 = len(prefixes[0]) if prefixes else _find_region_start(word, 0)
    r2 = _find_region_start(word, r1)

    word = _step_1a(word)
    if word in STOP_AFTER_1A:
        return word
    word = _step_1b(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    base, suffix = _split_suffix(word, STEP_2)
    required_endings = {"ogi": tuple("l"), "li": tuple("cdeghkmnrt")}.get(suffix, "")
    if suffix and len(base) >= r1 and base.endswith(required_endings):
        word = base + STEP_2[suffix]

    base, suffix = _split_suffix(word, STEP_3)
    if suffix and len(base) >= (r2 if suffix == "ative" else r1):
        word = base + STEP_3[suffix]

    base, suffix = _split_suffix(word, STEP_4)
    if suffix and len(base) >= r2 and (suffix != "ion" or base.endswith(("s", "t"))):
        word = base

    base, suffix = _split_suffix(word, ["e", "l"])
    if suffix == "e" and (
        len(base) >= r2 or (len(base) >= r1 and not _ends_in_short_syllable(base))
    ):
        word = base
    elif suffix == "l" and len(base) >= r2 and base.endswith("l"):
        word = base
    return word.replace("Y", "y")
