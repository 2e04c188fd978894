"""Plain Python versions of the corpus jobs, one document at a time or all against all."""

import hashlib
import re
import zlib

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def leaks(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = PHRASE_WORD.findall(lower(text))
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w = PHRASE_WORD.findall(lower(text))
        hit, found = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (at := tuple(w[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[at]
        found = sorted(str(x) for x in found if x is not None)
        out.append((doc_id, len(w), len(hit), len(found), sha(",".join(found)), bool(hit)))
    return out


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def secrets(docs):
    out = []
    for doc_id, text in docs:
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        out.append((doc_id, *[sum(s[1] == k for s in spans) for k in range(3)], sha(listed)))
    return out


def mix_targets(docs, weights=(5, 2, 1), share=1.5, most=2.0):
    sizes = {}
    for _, source, text in docs:
        sizes[source] = sizes.get(source, 0) + len(SPACE_WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while free:
        left = share * sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > most * sizes[s]}
        for s in above or free:
            target[s] = most * sizes[s] if above else weight[s] * level
        free -= above or free
    return sizes, target


def conversations(rows):
    out, by_id = [], {}
    for conv, turn, role, text in rows:
        by_id.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    for conv, turns in by_id.items():
        turns.sort()
        learned = "".join(t[3] for t in turns if t[2] == "assistant")
        out.append((conv, len(turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns)), len(learned), sha(learned)))
    return out


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def url_verdict(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = lower(re.match("[^/?#]*", rest)[0])
    path = re.match("[^?#]*", rest[len(host) :])[0]
    best = None
    for verdict, rule in rules:
        cut = rule.index("/")
        if ("." + host).endswith("." + rule[:cut]) and path.startswith(rule[cut:]) and len(rule) >= len(best[1] if best else ""):
            best = (verdict, rule)
    return host, path, best and best[1], best[0] if best else default


def similar(docs, size, percent):
    sets = []
    for _, text in docs:
        w = SPACE_WORD.findall(lower(text))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(docs)))
    where = {}
    for i, s in enumerate(sets):
        shared = {}
        for x in s:
            for j in where.setdefault(x, []):
                shared[j] = shared.get(j, 0) + 1
            where[x].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = root[i], root[j]
                root = [a if r == b else r for r in root] if a != b else root
    least = {}
    for (doc_id, _), r in zip(docs, root):
        least[r] = min(doc_id, least.get(r, doc_id))
    return [(d, len(s), least[r]) for (d, _), s, r in zip(docs, sets, root)]


def repeats(docs, length=100):
    first, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            piece = data[i : i + length]
            if piece in first:
                gone[i : i + length] = b"\1" * length
            first.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept)))
    return out


def measures(docs):
    out = []
    for doc_id, text in docs:
        text = text or ""
        w = SPACE_WORD.findall(text)
        at = {}
        for i in range(len(w) - 2):
            at.setdefault(tuple(w[i : i + 3]), []).append(i)
        again = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
        lines = [x for x in text.split("\n") if SPACE_WORD.search(x)]
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        out.append((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                    len(again), failed))
    return out


def near(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def spellings(words, least_letters=5, least_count=3, times=2):
    n = {w: words.count(w) for w in set(words)}
    n = {w: c for w, c in n.items() if len(w) >= least_letters and c >= least_count}
    form, out = {}, []
    for w in n:
        around = sorted((-n[x], x) for x in n if near(w, x))
        form[w] = around[0][1] if around and -around[0][0] >= times * n[w] else None
        out.append((w, form[w], n[w], len(around)))
    def root(w):
        return root(form[w]) if form[w] else w
    return [(w, f, root(w), c, k, n.get(f)) for w, f, c, k in out]
