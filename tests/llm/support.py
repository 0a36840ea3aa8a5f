"""Synthetic text generators and brute-force reference implementations for the corpus tests."""

import re
from collections.abc import Iterable
from random import Random

DOC_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba do fi ku le mo na pi ro su te vi".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)]
# Synthetic placeholders for insults.
TOXIC_WORDS = ("grawlix", "snarfblat", "zorch", "wazzock")


def generate_text(rng: Random, num_words: int) -> str:
    """Return a text of ``num_words`` random synthetic words."""
    return " ".join(rng.choices(_WORDS, k=num_words))


def replace_random_words(
    rng: Random, text: str, count: int, vocabulary: Iterable[str] = _WORDS
) -> str:
    """Replace ``count`` randomly chosen words in the text with words from ``vocabulary``."""
    words = text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = rng.choice(list(vocabulary))
    return " ".join(words)


def shingles(text: str | None, width: int) -> set[tuple]:
    """Return the word shingles of a text, lowercasing ASCII letters only."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
