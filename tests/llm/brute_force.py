"""Plain-Python versions of the corpus operators, for small inputs."""

import hashlib
import re
from collections import defaultdict


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contamination(docs, items, window=13, share=0.05):
    """{doc_id: (n_words, n_hit, sorted item ids, contaminated)}"""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    grams = defaultdict(set)
    for item, text in items:
        words = word.findall(low(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words and item is not None else 0):
            grams[tuple(words[i : i + size])].add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = word.findall(low(text)), set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(words) - size + 1):
                if own := grams.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        out[doc] = len(words), len(hit), sorted(found), bool(hit) and len(hit) >= share * len(words)
    return out


def items_digest(items):
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", low(text))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def components(nodes, linked):
    """{node: least node reachable}, linked(a, b) deciding about each pair."""
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    ordered = sorted(nodes)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            x, y = top(a), top(b)
            if x != y and linked(a, b):
                group[max(x, y)] = min(x, y)
    return {n: top(n) for n in nodes}


def near_duplicates(docs, size, percent=80):
    """{doc_id: (set size, least doc_id reachable)}"""
    sets = {doc: shingles(text, size) for doc, text in docs}

    def linked(a, b):
        x, y = sets[a], sets[b]
        if not x or not y or min(len(x), len(y)) * 100 < max(len(x), len(y)) * percent:
            return False
        both = len(x & y)
        return 100 * both >= percent * (len(x) + len(y) - both)

    groups = components(list(sets), linked)
    return {doc: (len(sets[doc]), groups[doc]) for doc in sets}


def personal_data(text):
    """(kind, start, end) of each pattern match that passes its check, by start and kind."""
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in reversed(m[0]) if c.isdigit()]
        if 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return [(k, s, e) for s, _, k, e in sorted(found)]
