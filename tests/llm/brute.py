"""Plain single-machine versions of the corpus operators, for small tables."""

import hashlib
import re

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text, n=3):
    w = words(ascii_lower(text))
    if not w:
        return 0
    shingles = [" ".join(w[i:i + n]) for i in range(len(w) - n + 1)] or [" ".join(w)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """The smallest reachable node of each, given a test of direct links."""
    root = {}
    for first in sorted(nodes):
        if first in root:
            continue
        root[first], todo = first, [first]
        while todo:
            a = todo.pop()
            for b in nodes:
                if b not in root and linked(a, b):
                    root[b] = first
                    todo.append(b)
    return root


def targets(sizes, weights=(3, 1, 2), volume=1.5, most=2):
    """Water filling by repetition: cap what is over, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, free, left = {}, set(names), volume * sum(sizes.values())
    while free:
        level = left / sum(w[s] for s in free)
        over = {s for s in free if level * w[s] > most * sizes[s]}
        for s in over or free:
            out[s] = most * sizes[s] if over else level * w[s]
        left -= sum(out[s] for s in over)
        free -= over or free
    return out


def sainte_lague(votes, seats):
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        best = max(votes, key=lambda k: (votes[k] / (2 * won[k] + 1), [-ord(c) for c in str(k)]))
        won[best] += 1
    return won


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def secret_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
