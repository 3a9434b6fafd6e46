"""Synthetic text data and pure-Python helpers shared by the brute-force reference checks."""

import random
import re
import string

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, empty, blank, mixed-case, non-ASCII, control-character and very long single-word texts.
EDGE_CASE_TEXTS = [
    *(None, None, "", "", " \t\r\n", "\n\n"),
    *(
        "One",
        "one",
        "ÉTÉ été",
        "éTé ÉtÉ",
        "a\x00b c",
        "a\u00a0b\x1cc\x85d",
        "😀 😀\v😀\f😀",
    ),
    "x" * 200_000,
    "x" * 199_999 + "y",
]


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters."""
    return re.findall(pattern, lower(text))


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne ru sa te vo"
) -> str:
    """Generate a text of random words with one to four syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to a text."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)
