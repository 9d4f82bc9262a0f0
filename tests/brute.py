"""Brute-force, single-process models of the jobs, written directly from their
definitions over Python lists.  Tests compare the Spark jobs against them on small
inputs; none of this code is used by the library."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timezone

ISO_RE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})")


def lines_lf(value):
    return [l[:-1] if l.endswith("\r") else l for l in value.split("\n")]


def lines_any(value):
    parts = re.split(r"\r\n|\n|\r", value)
    if value and value[-1] in "\r\n":
        parts = parts[:-1]
    return parts


def tag(line):
    return line.split(" ")[0]


def tag_tokens(lines, t):
    tagged = [l for l in lines if tag(l) == t]
    if not tagged:
        return None
    out = []
    for l in tagged:
        out += [x for x in l.split(" ")[1:] if x != ""]
    return out


def parse_record(record_id, file_name, value):
    lines = lines_lf(value)
    heads = [i for i, l in enumerate(lines) if tag(l) == "REVISION"]
    revs = []
    for j, h in enumerate(heads):
        end = heads[j + 1] if j + 1 < len(heads) else len(lines)
        rl = lines[h:end]
        tok = rl[0].split(" ")
        if len(tok) < 4:
            continue
        get = lambda i: tok[i] if i < len(tok) else None
        revs.append(dict(record_id=record_id, file_name=file_name, rev_pos=j, article_id=tok[1], rev_id=tok[2],
                         title=tok[3], ts_raw=get(4), user_name=get(5), editor=get(6),
                         links=tag_tokens(rl, "MAIN"), lines=rl))
    return revs


def revisions(records):
    out = []
    for r in records:
        out += parse_record(r["record_id"], r["file_name"], r["value"])
    return out


def unique_revisions(revs):
    best = {}
    for r in revs:
        k = r["rev_id"]
        if k not in best or (r["record_id"], r["rev_pos"]) < (best[k]["record_id"], best[k]["rev_pos"]):
            best[k] = r
    return list(best.values())


def epoch_ms(ts):
    if ts is None or not ISO_RE.fullmatch(ts):
        return None
    try:
        dt = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    except ValueError:
        return None
    return int(dt.timestamp()) * 1000


def iso_utc(ms):
    if ms is None:
        return None
    return datetime.fromtimestamp(ms // 1000, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def occurrences(revs):
    out = []
    for r in revs:
        if r["links"] is None:
            continue
        if not r["links"]:
            out.append((r["title"], None))
        for l in r["links"]:
            out.append((r["title"], l))
    return out


def adjacency(occ):
    adj = {}
    for s, d in occ:
        adj.setdefault(s, set())
        if d is not None:
            adj[s].add(d)
    return {k: sorted(v) for k, v in adj.items()}


def rank_rounds(adj, rounds, damping=0.85, start=None):
    """List of dicts title -> rank, for rounds 0..N."""
    ranks = dict(start) if start is not None else {t: 1.0 for t in adj}
    nodes = set(adj) | {d for ls in adj.values() for d in ls}
    hist = [ranks]
    for _ in range(rounds):
        inflow = defaultdict(float)
        for u, ls in adj.items():
            if ls and u in ranks:
                for v in ls:
                    inflow[v] += ranks[u] / len(ls)
        ranks = {v: (1 - damping) + damping * inflow.get(v, 0.0) for v in nodes}
        hist.append(ranks)
    return hist


def word_counts(values):
    c = Counter()
    for v in values:
        c.update(re.findall(r"[^ \t\n\r\f]+", v))
    return c


def java_split_space(line):
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def word_counts_single_space(values):
    c = Counter()
    for v in values:
        for line in lines_any(v):
            c.update(java_split_space(line))
    return c


def fold(s):
    return unicodedata.normalize("NFC", s).lower()


def parse_state_line(value):
    v = value[:-1] if value.endswith("\r") else value
    f = v.split("\t")
    if v.strip() == "":
        return None, "empty"
    if f[0] == "":
        return None, "no_title"
    if len(f) < 2:
        return None, "no_rank"
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", f[1]):
        return None, "bad_rank"
    links = sorted(set((f[2] if len(f) > 2 else "").split()))
    return (f[0], float(f[1]), links), None
