"""Plain versions of the corpus operators, for small inputs."""

import re
from collections import Counter
from zlib import crc32

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RUN = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return WORD.findall(lower(text))


def runs(text):
    return RUN.findall(lower(text))


def shingles(text, size):
    w = runs(text)
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(sets, percent):
    """Smallest key reachable over pairs that share enough shingles."""
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(k for k in sets if sets[k])
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in sets}


def fold(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def periodic_runs(words):
    """(start, length, period) of all runs of at least four periods and six words."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def spelling_variants(texts):
    """(word, form, root, n, n_near, form_n) over all pairs of words."""
    counts = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", lower(text)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    beside = {w: [v for v in counts if near(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in beside.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 5 * counts[w]}
    rows = []
    for w in sorted(counts):
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, counts[w], len(beside[w]), counts.get(form.get(w))))
    return rows


def joined(links):
    """The sets of nodes that links join, nodes linked with themselves included."""
    groups = {}
    for a, b in links:
        one, other = groups.get(a, {a}), groups.get(b, {b})
        if one is not other:
            one |= other
        for k in one:
            groups[k] = one
    return [set(g) for g in {id(g): g for g in groups.values()}.values()]
