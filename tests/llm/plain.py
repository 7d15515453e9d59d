"""Plain Python versions of the corpus operators, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def targets(sizes, weights, repeats=3.0):
    """Budgets by source: shared by weight, capped, the excess shared again."""
    total, capped = float(sum(sizes.values())), {}
    while True:
        free = [s for s in sizes if s not in capped]
        if not free:
            return capped
        rest, weight = total - sum(capped.values()), sum(weights[s] for s in free)
        shares = {s: rest * weights[s] / weight for s in free}
        over = [s for s in free if shares[s] > repeats * sizes[s]]
        if not over:
            return capped | shares
        capped |= {s: repeats * sizes[s] for s in over}


def fingerprint(text, shingle=4):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = words(lower)
    if not w:
        return 0
    parts = [" ".join(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, distance=4):
    """doc -> smallest doc of its group, for {doc: fingerprint}."""
    root = {d: d for d in marks}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    docs = sorted(marks)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            if bin(marks[a] ^ marks[b]).count("1") <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in docs}


def without_repeats(docs, width=13):
    """doc -> (words, words removed, text kept), for {doc: text}."""
    first = {}
    for d in sorted(docs):
        w = words(docs[d])
        for i in range(len(w) - width + 1):
            first.setdefault(tuple(w[i : i + width]), d)
    out = {}
    for d, text in docs.items():
        w = words(text)
        gone = {i + k for i in range(len(w) - width + 1) if first[tuple(w[i : i + width])] < d for k in range(width)}
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


PLAIN_SPANS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


def plain_spans(text):
    found = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, pattern, enough) in enumerate(PLAIN_SPANS)
        for m in pattern.finditer(text or "")
        if enough(m)
    ]
    return [name for _, _, name in sorted(found)]


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    w = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(5)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def edits_within(probe: str, text: str) -> int:
    """Fewest edits that turn ``probe`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(probe, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)
