"""Made-up documents with the awkward cases that every text operator has to survive."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, label string, tokens string, score string"
WORDS = {
    "en": "the of and to in is that for it with as was on be at by this have from they which would there",
    "de": "der die und das ist nicht mit auf für eine sich auch nach wird bei einer noch aber über schön",
    "fr": "le la les des est dans que pour une qui pas sur plus avec sont été aussi leur même très où",
    "es": "el los las del una por con para está como más pero sus este entre también fue había desde año",
}


def prose(rng: random.Random, lang: str, n: int) -> str:
    """``n`` words in sentences of about ten."""
    words = [rng.choice(WORDS[lang].split()) for _ in range(n)]
    for i in range(9, n, 10):
        words[i] += "."
    return " ".join(words).capitalize() + "."


def documents(n: int = 120) -> list[tuple]:
    """``n`` texts in four languages, then nulls, empty, blank, huge, repeated and letterless rows.

    The last three columns have names that operators use for their own results.
    """
    rng = random.Random(3)
    langs = list(WORDS)
    rows = [(i, prose(rng, langs[i % 4], 60), langs[i % 4], f"s{i % 3}") for i in range(n)]
    rows += [(n, None, "en", "s0"), (n + 1, "", "en", None), (n + 2, " \n\t ", None, "s1"),
             (n + 3, prose(rng, "en", 60_000), "en", "s1"), (n + 4, "12 % 34", "de", "s2"),
             (n + 5, "word", None, None), (None, prose(rng, "fr", 60), "fr", "s2"),
             rows[0], rows[0], (n + 6, rows[1][1], "de", "s1"), (n + 7, "😀 \x00 \\ </turn>", "en", "s0")]
    return [(*r, "x", "y", "z") for r in rows]
