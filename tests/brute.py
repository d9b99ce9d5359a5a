"""Plain-Python versions of the post rules, for checking the Spark plans on small tables."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict

import regex

WORD = regex.compile(r"[\p{L}\p{N}]+")
POLARITY_BITS = {"positive": 1, "negative": 2, "negator": 4}


def words(text):
    if text is None:
        return None
    return WORD.findall(unicodedata.normalize("NFC", text).lower())


def _desc(value):
    # Sort key for "greatest first, null last" on strings.
    return (value is None, tuple(-ord(c) for c in value) if value is not None else ())


def latest_copies(records):
    """Each id once: latest received_at, then greatest text, then greatest user name."""
    best = {}
    for r in records:
        # Past the stated order, copies are told apart by post time, language and handle.
        key = (r["received_at"], r["text"] is not None, r["text"] or "",
               r["user_name"] is not None, r["user_name"] or "", r["created_at"],
               r["lang"] is not None, r["lang"] or "", r["screen_name"] is not None, r["screen_name"] or "")
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r)
    return [v[1] for v in best.values()]


def first_deliveries(records):
    """Each id once: smallest received_at, then greatest text, then greatest user name."""
    best = {}
    for r in records:
        # Past the stated order, the later post time, then the greater language and handle win.
        key = (r["received_at"], _desc(r["text"]), _desc(r["user_name"]),
               -r["created_at"].timestamp(), _desc(r["lang"]), _desc(r["screen_name"]))
        if r["id"] not in best or key < best[r["id"]][0]:
            best[r["id"]] = (key, r)
    return [v[1] for v in best.values()]


def lexicon(rows):
    entries = defaultdict(int)
    for term, lang, polarity in rows:
        bit = POLARITY_BITS.get(polarity.strip().lower())
        term = unicodedata.normalize("NFC", term.strip(" \t\n\x0b\f\r")).lower()
        if bit and term:
            entries[(lang.strip(" \t\n\x0b\f\r"), term)] |= bit
    return entries


def score(text, lang, entries):
    tokens = words(text)
    if tokens is None:
        return None, None, None
    flags = [entries.get((lang, t), 0) if lang is not None else 0 for t in tokens]
    positives = negatives = 0
    for i, f in enumerate(flags):
        negated = i > 0 and flags[i - 1] & 4
        if f & 1:
            negatives, positives = (negatives + 1, positives) if negated else (negatives, positives + 1)
        if f & 2:
            positives, negatives = (positives + 1, negatives) if negated else (positives, negatives + 1)
    if positives and negatives:
        label = "mixed"
    elif positives:
        label = "positive"
    elif negatives:
        label = "negative"
    else:
        label = "neutral"
    return label, positives, negatives


def search(posts, keys, k=50, lang="pt"):
    """(marca, linha, id) of the k newest posts holding every key token."""
    candidates = [p for p in latest_copies(posts) if p["lang"] == lang and p["text"] is not None]
    indexed = [(set(words(p["text"])), p) for p in candidates]
    found = set()
    for marca, linha in keys:
        need = set(words(f"{marca} {linha}"))
        hits = [p for toks, p in indexed if need <= toks]
        hits.sort(key=lambda p: (p["created_at"], p["id"]), reverse=True)
        found |= {(marca, linha, p["id"]) for p in hits[:k]}
    return found


def components(pairs):
    """Union-find over (name, link) pairs: name -> (smallest name of its group, group size)."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, link in pairs:
        a, b = find(("n", name)), find(("l", link))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        if node[0] == "n":
            groups[find(node)].append(node[1])
    result = {}
    for members in groups.values():
        for name in members:
            result[name] = (min(members), len(members))
    return result


def sessions(posts, gap=dt.timedelta(minutes=30)):
    """(screen_name, start, end, posts) of sessions split by more than `gap` of silence."""
    by_author = defaultdict(list)
    for p in posts:
        if p["screen_name"] is not None:
            by_author[p["screen_name"]].append(p["created_at"])
    out = set()
    for author, times in by_author.items():
        times.sort()
        start = last = times[0]
        count = 1
        for t in times[1:]:
            if t - last > gap:
                out.add((author, start, last + gap, count))
                start, count = t, 0
            last = t
            count += 1
        out.add((author, start, last + gap, count))
    return out
