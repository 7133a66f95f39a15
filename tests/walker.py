"""A literal, sequential statement of the era rules, used as the expected
result for the distributed operators (one key at a time, in Python)."""

from __future__ import annotations

from collections import defaultdict


def walk(records, window=30, zero_split=True):
    """records: iterable of (start, end) day numbers of one key.

    Returns [(S, E, count, gap_non_stockpile, gap_stockpile), ...] in order.
    """
    if window < 0:
        return []
    rows = sorted(records)
    if not rows:
        return []
    out = []
    S, E = rows[0]
    cnt, gns, gst = 1, 0, 0
    for s, e in rows[1:]:
        joins = s < E + window and (S < e or not zero_split)
        if joins:
            if s > E:
                gns += s - E
                gst += s - E
            elif s == E:
                gst += -1
            else:
                gst += s - min(e, E)
            E = max(E, e)
            cnt += 1
        else:
            out.append((S, E, cnt, gns, gst))
            S, E, cnt, gns, gst = s, e, 1, 0, 0
    out.append((S, E, cnt, gns, gst))
    return out


def walk_keyed(rows, window=30, zero_split=True):
    """rows: iterable of (key, start, end). Returns sorted (key, S, E, c, gns, gst)."""
    by_key = defaultdict(list)
    for k, s, e in rows:
        by_key[k].append((s, e))
    out = []
    for k, recs in by_key.items():
        for era in walk(recs, window, zero_split):
            out.append((k, *era))
    return sorted(out, key=row_order)


def row_order(t):
    """Sort key for result tuples whose first field may be None."""
    return (t[0] is None, t[0] if t[0] is not None else 0, *t[1:])
