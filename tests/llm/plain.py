"""Plain, slow versions of what the operators compute, for comparison on small tables."""

import hashlib
import re
from collections import Counter, defaultdict

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORDS.findall(text or "")


def measures(text):
    found = words(text)
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(x for x in (text or "").split("\n") if words(x))
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"),
        "n_dup_lines": sum(lines.values()) - len(lines),
        "n_repeat_words": len(covered),
    }


def without_shared_lines(docs, least):
    """{doc_id: (lines, dropped, text)} of {doc_id: text}."""
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(FOLD)

    holders = defaultdict(set)
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < least]
        out[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def shingles(text, size):
    found = words((text or "").translate(FOLD))
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def components(docs, size, percent):
    """{doc_id: smallest doc_id that links reach} of {doc_id: text}, by comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in docs.items()}
    root = {i: i for i in docs}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(docs)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in ids}
