"""Plain Python versions of the corpus operators, one document or all pairs at a time, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def quality(text):
    w = words(text)
    windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {i + j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(8)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(w) < 20 or 100 * len(covered) > 30 * len(w)
    return len(w), sum(map(len, w)), symbols, repeated, len(covered), failed


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def accepted(kind, m):
    digits = re.sub("[^0-9]", "", m[0])
    return {
        "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
        "assign": lambda: len(m[2]) >= 6,
        "access": lambda: len(m[0]) >= 20,
        "hex": lambda: len(m[0]) >= 24,
    }.get(kind, lambda: True)()


def spans(text, patterns, by_place=False):
    found = [
        (order, m.start(), m.end(), kind)
        for order, (kind, pattern) in enumerate(patterns.items())
        for m in re.finditer(pattern, text or "") if accepted(kind, m)
    ]
    found.sort(key=(lambda s: (s[1], s[0])) if by_place else None)
    return ",".join(f"{k}:{a}:{b}" for _, a, b, k in found)


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def repeated_spans(texts, size):
    """For each text, its words, how many a repeated window of ``size`` words covers, and the hash of the others."""
    split = [words(t) for t in texts]
    windows = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = {i + j for i in range(len(w) - size + 1) if windows[tuple(w[i : i + size])] > 1 for j in range(size)}
        out.append((len(w), len(gone), sha256(" ".join(x for i, x in enumerate(w) if i not in gone))))
    return out


def shingles(text):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(text)]
    return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()


def near_groups(ids, texts, percent=90):
    """For each document, its number of shingles and the smallest id reachable by links."""
    sets, root = [shingles(t) for t in texts], list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    where = {}
    for i, s in enumerate(sets):
        for x in s:
            where.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        common = Counter(j for x in s for j in where[x] if j < i)
        for j, n in common.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                root[find(i)] = find(j)
    smallest = {}
    for i, d in enumerate(ids):
        smallest[find(i)] = min(d, smallest.get(find(i), d))
    return [(len(s), smallest[find(i)]) for i, s in enumerate(sets)]
