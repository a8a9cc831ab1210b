"""Plain-Python versions of the message and text rules, used as independent checks.

They follow the documented rules row by row over small collected inputs,
independently of the Spark implementations.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

DIGITS = re.compile(r"^(0|[1-9][0-9]*)$")


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def route(offset, message_id, data: bytes):
    """(kind, reason, user_id, seq, payload) for one raw message."""
    try:
        text = bytes(data).decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_no_dups,
                         parse_float=lambda s: ("float", s), parse_int=lambda s: ("int", s),
                         parse_constant=lambda s: ("const", s))
    except (UnicodeDecodeError, ValueError, _Dup):
        return ("rejected", "bad_json", None, None, None)
    if not isinstance(obj, dict):
        return ("rejected", "bad_json", None, None, None)
    user = obj.get("userId")
    if not isinstance(user, str):
        return ("rejected", "no_user", None, None, None)
    t = obj.get("type")
    if t not in ("audioChunk", "endOfStream"):
        return ("ignored", "other_type", user, None, None)
    if t == "endOfStream":
        return ("marker", None, user, None, None)
    order = obj.get("order")
    seq = None
    if isinstance(order, tuple) and order[0] == "int":
        n = int(order[1])
        seq = n if n >= 0 and n < 2 ** 63 else None
    elif isinstance(order, str) and DIGITS.match(order) and int(order) < 2 ** 63:
        seq = int(order)
    if seq is None:
        return ("rejected", "bad_order", user, None, None)
    payload = obj.get("data")
    if not isinstance(payload, str):
        return ("rejected", "no_data", user, None, None)
    return ("chunk", None, user, seq, payload)


def route_all(rows):
    """rows: (msg_offset, message_id, data) -> list of routed tuples."""
    out = []
    for off, mid, data in rows:
        kind, reason, user, seq, payload = route(off, mid, data)
        out.append((off, mid, user, kind, reason, seq, payload))
    return out


def latest(routed):
    best = {}
    for off, _mid, user, kind, _r, seq, payload in routed:
        if kind != "chunk":
            continue
        k = (user, seq)
        if k not in best or off > best[k][0]:
            best[k] = (off, payload)
    return {k: v for k, v in best.items()}


def first_missing(seqs) -> int:
    s = set(seqs)
    k = 0
    while k in s:
        k += 1
    return k


def reassemble(routed):
    lat = latest(routed)
    by_user = defaultdict(dict)
    for (user, seq), (_off, payload) in lat.items():
        by_user[user][seq] = payload
    users = {r[2] for r in routed if r[3] in ("chunk", "marker")}
    out = {}
    for u in users:
        k = first_missing(by_user[u].keys())
        out[u] = (k, "".join(by_user[u][i] for i in range(k)))
    return out


def stream_reassemble(routed):
    """Marker-driven reassembly in offset order: {marker_offset: (user, k, payload)}."""
    buf = defaultdict(dict)
    out = {}
    for off, _mid, user, kind, _r, seq, payload in sorted(routed, key=lambda r: r[0]):
        if kind == "chunk":
            buf[user][seq] = payload
        elif kind == "marker":
            k = first_missing(buf[user].keys())
            out[off] = (user, k, "".join(buf[user].pop(i) for i in range(k)))
    return out


def words(text: str) -> list[str]:
    """Lower-cased maximal runs of Unicode letters, digits and '_'."""
    return [w for w in re.findall(r"[^\W]+", text.lower())]


def word_counts(texts) -> Counter:
    c = Counter()
    for t in texts:
        if t is not None:
            c.update(words(t))
    return c


_BREAK = re.compile(r"(?<=[.!?])(?=\s|$)|\r\n|\r|\n")


def summary(body: str, top: int = 3):
    """(sentence count, summary) by the document's own word frequencies."""
    sents = [p.strip() for p in _BREAK.split(body)]
    sents = [p for p in sents if p]
    freq = Counter(words(body))
    scored = []
    for i, s in enumerate(sents):
        ws = words(s)
        scored.append(((sum(freq[w] for w in ws) / len(ws)) if ws else 0.0, i))
    best = sorted(scored, key=lambda t: (-t[0], t[1]))[:top]
    keep = sorted(i for _s, i in best)
    return len(sents), " ".join(sents[i] for i in keep)
