"""Plain-Python models of the call rules, written independently of the Spark code.

They scan characters one by one and are quadratic, which is fine for the small tables the
tests use. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ("address", "call_type", "date_time", "latitude", "longitude", "report_location", "incident_id")


def split_line(line: str | None) -> list[str] | None:
    """Fields of a line, or None when malformed."""
    if line is None:
        return None
    text = line.rstrip(",")
    fields, start = [], 0
    for i, ch in enumerate(text):
        if ch == "," and text.count('"', i + 1) % 2 == 0:
            fields.append(text[start:i])
            start = i + 1
    fields.append(text[start:])
    if len(fields) > 7:
        return None
    fields += [""] * (7 - len(fields))
    fields[5] = fields[5].replace('"', "")
    return fields


def clean(call_type: str) -> str:
    return "".join(ch for ch in call_type if ch not in '"-|,')


def _is_word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd")


def is_fire(cleaned: str) -> bool:
    if any(ch in cleaned for ch in "\n\r\u0085\u2028\u2029"):
        return False
    for i in range(len(cleaned) - 3):
        word = cleaned[i:i + 4]
        if all(c in pair for c, pair in zip(word, ("fF", "iI", "rR", "eE"))):
            before = cleaned[i - 1] if i > 0 else ""
            after = cleaned[i + 4] if i + 4 < len(cleaned) else ""
            if not (before and _is_word(before)) and not (after and _is_word(after)):
                return True
    return False


def _nearest_float32(d: Decimal) -> float:
    approx = struct.unpack("<f", struct.pack("<f", float(d)))[0]
    bits = struct.unpack("<I", struct.pack("<f", approx))[0]
    candidates = [approx]
    for delta in (-1, 1):
        try:
            candidates.append(struct.unpack("<f", struct.pack("<I", (bits + delta) & 0xFFFFFFFF))[0])
        except OverflowError:
            pass
    candidates = [c for c in candidates if c == c]
    return min(candidates, key=lambda c: (abs(Decimal(c) - d), struct.unpack("<I", struct.pack("<f", c))[0] & 1))


def print_coordinate(text: str) -> str | None:
    if text == "":
        return "0.0000"
    trimmed = text.strip("".join(chr(c) for c in range(0x21)))
    if not re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", trimmed):
        return None
    try:
        value = Decimal(trimmed)
    except InvalidOperation:
        return None
    f = _nearest_float32(value)
    q = Decimal(f).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if f < 0 or (f == 0 and str(f).startswith("-")):
        return "-" + format(abs(q), ".4f")
    return format(q, ".4f")


def parse_rows(rows):
    """rows of (key..., line) -> list of (key..., fields or None)."""
    return [(*r[:-1], split_line(r[-1])) for r in rows]


def clean_frequency(lines: list[str | None]) -> Counter:
    out = Counter()
    for line in lines:
        f = split_line(line)
        if f is not None:
            out[clean(f[1])] += 1
    return out


def raw_frequency(lines: list[str | None]) -> Counter:
    out = Counter()
    for line in lines:
        f = split_line(line)
        out[None if f is None else f[1]] += 1
    return out


def pad(text: str, width: int) -> str:
    """Java's %-Ns: pad on the right to width UTF-16 units, never truncate."""
    units = len(text.encode("utf-16-le")) // 2
    return text + " " * max(0, width - units)


def detail_lines(calls: list[list[str]]) -> list[str]:
    """Detail report lines for one batch of cleaned calls."""
    groups = defaultdict(list)
    for c in calls:
        groups[c[1]].append(c)
    out = []
    for t in sorted(groups, key=lambda s: s.encode("utf-8")):
        items = sorted(groups[t], key=lambda c: tuple(c[i].encode("utf-8") for i in (2, 6, 0, 3, 4, 5)))
        out.append(pad(t, 10) + " calls: " + str(len(items)))
        for c in items:
            lon, lat = print_coordinate(c[4]), print_coordinate(c[3])
            out.append("   " + pad(c[1], 36) + " " + pad(c[2], 24) + " " + pad(c[0], 42)
                       + f" ({'null' if lon is None else lon}, {'null' if lat is None else lat})")
    return out


def total_lines(totals: dict[str, int], by_frequency: bool) -> list[str]:
    if by_frequency:
        order = sorted(totals, key=lambda t: (-totals[t], t.encode("utf-8")))
    else:
        order = sorted(totals, key=lambda t: t.encode("utf-8"))
    return ["  " + pad(t, 40) + "  total received: " + str(totals[t]) for t in order]
