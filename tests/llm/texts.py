"""Synthetic text data for tests."""

import random
import re

# Null, empty and blank text, unusual whitespace and characters, duplicate rows, and null and duplicate IDs.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "ÉCOLE İstanbul ΣΑΣ é no break 😀 \x00 a\x1cb line end END"),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (9005, "one id for another text"),
    (None, "a text without an id"),
    (-(2**63), "x"),
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    return "".join(
        "ba de ki lo mu na pe ri so tu".split()[int(digit)] for digit in str(word_id)
    )


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
