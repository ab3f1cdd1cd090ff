"""Small document tables with nulls, empty, long and repeated texts, and a clashing column name."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("da", "ne", "po", "si", "tu", "wy")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, node string"


def prose(seed: int, words: int) -> str:
    """Made-up text, the same for the same seed."""
    pick = random.Random(seed)
    lines = [" ".join(pick.choices(WORDS, k=8)) + "." for _ in range(-(-words // 8))]
    return "\n".join(lines)


def texts() -> list[tuple]:
    """Rows of a documents table: plain ones, copies, near copies, and odd ones."""
    rows = [(i, prose(i, 60 + 5 * i)) for i in range(20)]
    rows += [(100, prose(3, 75)), (101, prose(3, 75).upper()), (102, prose(4, 80).replace("ka", "KA", 1).replace("lone", "x", 1))]
    rows += [(200, None), (201, ""), (202, "é"), (203, " \t\n "), (204, prose(99, 4000)), (None, "no id"), (205, "a"), (205, "a")]
    return [(i, t, "en" if t else None, None, len(t or ""), "other") for i, t in rows]
