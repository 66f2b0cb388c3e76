"""Brute-force, single-process versions of the jobs, used as test oracles.

They read the same Parquet tables with pyarrow and compute results with
plain Python (``json``, ``regex``), row by row, following the written
definitions of each job rather than the Spark code.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import regex

UTC = timezone.utc
LOCAL = timezone(timedelta(hours=9))
WS = "[ \t\n\x0b\f\r]"
TERM_RE = regex.compile(r"[\p{L}\p{N}_]{2,}")
WORD_RE = regex.compile(r"[\p{L}\p{N}_]+")
INT64 = (-(2**63), 2**63 - 1)


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def micros(ts: datetime) -> int:
    d = ts - datetime(1970, 1, 1, tzinfo=UTC)
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def from_micros(m: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=m)


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def load_json(s):
    try:
        return json.loads(s)
    except (ValueError, TypeError):
        return None


def obj(v):
    return v if isinstance(v, dict) else None


def get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def s_or_none(v):
    return v if isinstance(v, str) else None


def int_or_none(v):
    return v if is_int(v) else None


def hashtags_raw(entities):
    """hashtags[].text with null entries kept; None when absent."""
    hs = get(entities, "hashtags")
    if not isinstance(hs, list):
        return None
    return [s_or_none(h.get("text")) if isinstance(h, dict) else None for h in hs]


def hashtags(entities):
    raw = hashtags_raw(entities)
    return None if raw is None else [t for t in raw if t is not None]


# ---------------------------------------------------------------- stream lines


def classify(line):
    if regex.fullmatch(WS + "*", line):
        return None, "blank"
    o = load_json(line)
    if not isinstance(o, dict):
        return None, "malformed"
    if not is_int(o.get("id")):
        return None, "no_id"
    return o, None


def posts(base):
    """Valid posts as dicts with seq, arrived_at, post."""
    out = []
    for r in table(base, "post_lines"):
        o, reason = classify(r["line"])
        if o is not None:
            out.append({"seq": r["seq"], "arrived_at": r["arrived_at"], "post": o})
    return out


def quarantine(base):
    out = []
    for r in table(base, "post_lines"):
        o, reason = classify(r["line"])
        if o is None:
            out.append((r["seq"], r["line"], reason))
    return out


def parse_created(s):
    if not isinstance(s, str):
        return None
    try:
        return datetime.strptime(s, "%a %b %d %H:%M:%S %z %Y").astimezone(UTC)
    except ValueError:
        return None


def window_end(ts: datetime, seconds: int) -> datetime:
    step = seconds * 1_000_000
    m = micros(ts)
    return from_micros(m - m % step + step)


def ticks(m: int, span_s: int, every_s: int):
    step, span = every_s * 1_000_000, span_s * 1_000_000
    first = -((-m) // step) * step
    t = first
    out = []
    while t <= m + span:
        out.append(t)
        t += step
    return out


# ---------------------------------------------------------------- tags


def dictionaries(base):
    aliases = defaultdict(list)
    for r in sorted(table(base, "tag_aliases"), key=lambda r: r["rule_id"]):
        aliases[r["profile"]].append((r["alias"], r["canonical"]))
    stops = defaultdict(set)
    for r in table(base, "stop_terms"):
        stops[r["profile"]].add(r["term"])
    return aliases, stops


def normalize(tags, aliases, stops):
    out = []
    seen = set()
    for t in tags or []:
        if t is None:
            continue
        u = t.upper()
        for a, c in aliases:
            u = u.replace(a, c)
        for piece in u.split("-"):
            if piece not in seen:
                seen.add(piece)
                out.append(piece)
    return [p for p in out if p not in stops]


def stream_tags(base, profile="stream", source="own"):
    aliases, stops = dictionaries(base)
    rows = []
    for p in posts(base):
        o = p["post"]
        if source == "own":
            tags = hashtags(o.get("entities"))
        else:
            tags = hashtags(get(o, "extended_tweet", "entities"))
        if profile == "raw":
            norm = [t for t in (tags or []) if t not in stops["raw"]]
        else:
            norm = normalize(tags, aliases[profile], stops[profile])
        rows.append({**p, "id": o["id"], "tags": norm})
    return rows


def count_windows(rows, seconds):
    c = Counter()
    for r in rows:
        w = window_end(r["arrived_at"], seconds)
        for t in r["tags"]:
            c[(w, t)] += 1
    return c


def rank(counts: Counter, min_count, k):
    by_group = defaultdict(list)
    for (g, t), n in counts.items():
        if n >= min_count:
            by_group[g].append((t, n))
    out = []
    for g, items in by_group.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        for i, (t, n) in enumerate(items[:k]):
            out.append((g, i + 1, t, n))
    return out


# ---------------------------------------------------------------- stored


def stored_lists(base):
    out = []
    for r in table(base, "stored_tweets"):
        out.append({"source": "tweet", "id": r["id"], "timestamp": r["timestamp"], "date": r["date"], "hour": r["hour"],
                    "tags": hashtags(obj(load_json(r["entities"])) if r["entities"] else None)})
    for r in table(base, "stored_retweets"):
        rs = obj(load_json(r["retweeted_status"])) if r["retweeted_status"] else None
        out.append({"source": "retweet", "id": r["id"], "timestamp": r["timestamp"], "date": r["date"], "hour": r["hour"],
                    "tags": hashtags(get(rs, "entities"))})
    return out


def local_date_hour(m: int):
    d = from_micros(m).astimezone(LOCAL)
    return d.strftime("%Y-%m-%d"), d.hour


def stored_trend(base, clip):
    aliases, stops = dictionaries(base)
    c = Counter()
    for r in stored_lists(base):
        tags = normalize(r["tags"], aliases["stored"], stops["stored"])
        for t in ticks(r["timestamp"], 30, 20):
            if clip and (r["date"], r["hour"]) != local_date_hour(t):
                continue
            for tag in tags:
                c[(from_micros(t), tag)] += 1
    return rank(c, 3, 15)


def observation(rs_text):
    rs = obj(load_json(rs_text)) if rs_text else None
    if rs is None:
        return None
    vals = [rs.get(k) for k in ("id", "favorite_count", "quote_count", "retweet_count")]
    if not all(is_int(v) for v in vals):
        return None
    return vals[0], vals[1], vals[2], vals[3], vals[1] + vals[2] + vals[3]


def observations(rows):
    out = []
    for r in rows:
        ob = observation(r["retweeted_status"])
        if ob is not None:
            tid, fav, quo, ret, tot = ob
            out.append({"id": r["id"], "tweet_id": tid, "tweet_content": r["retweeted_status"], "favorite_count": fav,
                        "quote_count": quo, "retweeted_count": ret, "total": tot, "timestamp": r["timestamp"],
                        "date": r["date"], "hour": r["hour"]})
    return out


def ranked_posts(base, clip):
    obs = observations(table(base, "stored_retweets"))
    best = {}
    for o in obs:
        for t in ticks(o["timestamp"], 30, 20):
            if clip and (o["date"], o["hour"]) != local_date_hour(t):
                continue
            key = (t, o["tweet_id"])
            cand = (o["timestamp"], o["total"], o["tweet_content"])
            if key not in best or cand > best[key][0]:
                best[key] = (cand, o)
    per_tick = defaultdict(list)
    for (t, tid), (_, o) in best.items():
        per_tick[t].append(o)
    out = []
    for t, items in per_tick.items():
        items.sort(key=lambda o: (-o["total"], o["tweet_id"]))
        for i, o in enumerate(items[:10]):
            out.append((from_micros(t), i + 1, o))
    return out


def is_object_text(s):
    if s is None:
        return None
    return isinstance(load_json(s), dict)


# ---------------------------------------------------------------- text


def documents(base):
    return [p for p in posts(base) if isinstance(p["post"].get("text"), str)]


def tokenize(text):
    low = text.lower()
    stripped = regex.sub(WS + r"+\Z", "", low)
    if text and not stripped:
        return []
    return regex.split(WS, stripped)


def terms(text):
    return TERM_RE.findall(text.lower())


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n - n % 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(token, n=50):
    return murmur3_32(token.encode("utf-8")) % n


def hashed(text, n=50):
    return Counter(bucket(t, n) for t in tokenize(text))


def idf(n_docs, df):
    return math.log((n_docs + 1) / (df + 1))
