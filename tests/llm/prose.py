"""Made-up text for the tests of text operators."""

from __future__ import annotations

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quarry ridge shore tower".split()


def sentence(seed: int, n: int) -> str:
    """``n`` made-up words that depend on the seed."""
    out = []
    for _ in range(n):
        seed = (seed * 1103515245 + 12345) % 2**31
        out.append(WORDS[seed >> 16 & 15] + WORDS[seed >> 20 & 15][:3])
    return " ".join(out)
