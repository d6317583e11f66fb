"""Plain, slow versions of the corpus operators, and small made-up texts to compare on."""

from __future__ import annotations

import hashlib
import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Made-up texts: shared passages, copies, near copies, odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    passages = [" ".join(word() for _ in range(rng.randint(15, 70))) for _ in range(6)]
    texts: list[str | None] = []
    for _ in range(n):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60)))]
        for _ in range(rng.randint(0, 2)):
            parts += [rng.choice(passages), " ".join(word() for _ in range(rng.randint(0, 9)))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [texts[3], texts[3], texts[5]]
    for k in (7, 8, 9, 10):
        changed = texts[k].split(" ")
        for _ in range(1 + len(changed) // 60):
            changed[rng.randrange(len(changed))] = "new" + word()
        texts.append(" ".join(changed))
    texts += [None, "", " ", "\n\t ", "one", "Two Words", "one two three four", "x" * 3000, "ab " * 400, "nul\0inside of\0 words", "   thin", "ÀÉ 中文 字"]
    return [(k, t, "en", "made", None if t is None else len(t)) for k, t in enumerate(texts)]


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
