"""Plain-Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
import string
from itertools import combinations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups(nodes, linked) -> dict:
    """Smallest member of each node's connected component."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in combinations(sorted(parent), 2):
        if linked(a, b):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {n: root(n) for n in nodes}


def shingles(text: str | None, size: int = 4) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    n = min(size, len(words))
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if n else frozenset()


def without_repeats(texts: list[tuple], length: int = 400) -> list[tuple]:
    """``id, bytes, removed, kept digest`` after removing every repeated string of ``length`` bytes."""
    raw = [(k, (t or "").encode()) for k, t in texts]
    seen: dict[bytes, int] = {}
    for _, b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    out = []
    for k, b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out.append((k, len(b), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def hit_words(text: str | None, items: list[tuple], size: int = 13) -> tuple:
    """Words of a text, words inside benchmark windows, and the items that hit."""
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    own, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
    for item, passage in items:
        words = word.findall((passage or "").translate(LOWER))
        n = min(size, len(words))
        windows = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(own), len(hit), found


def secret_spans(text: str | None) -> list[tuple]:
    """``start, kind, end`` of the pattern matches; kinds 0 assign, 1 access, 2 hex."""
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)
