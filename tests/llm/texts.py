"""Invented documents for the tests; none of them is real text."""

from __future__ import annotations

import random


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(word(rng) for _ in range(n_words))


def edited(rng: random.Random, text: str, edits: int) -> str:
    """The text with some words replaced."""
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)
