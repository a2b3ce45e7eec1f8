"""Plain-Python sequential loader: the brute-force statement of a load.

Batches of valid rows are loaded one after another in ascending batch_date: fail the batch if a normalized user id is longer than 32 characters,
keep the lowest-seq row per natural key, skip keys already held, append.
"""

from __future__ import annotations

from collections import defaultdict


def normalize(user_id: str) -> str:
    if len(user_id) <= 32:
        return user_id
    return user_id[:32] + user_id[32:].rstrip(" ")


def sequential_load(valid, stored_keys):
    """``valid`` holds (batch_date, seq, the seven attempt columns). Return (inserted {key: (batch_date, seq, row7)}, per-batch stats)."""
    by_batch = defaultdict(list)
    for bd, seq, row in valid:
        by_batch[bd].append((seq, row))
    held = set(stored_keys)
    inserted = {}
    stats = {}
    for bd in sorted(by_batch):
        rows = sorted(by_batch[bd], key=lambda r: r[0])
        failed = any(len(normalize(r[1][0])) > 32 for r in rows)
        first = {}
        for seq, row in rows:
            key = (normalize(row[0]), row[5], row[6])
            if key not in first:
                first[key] = (seq, (key[0], *row[1:]))
        already = sum(1 for k in first if k in held)
        stats[bd] = dict(valid=len(rows), distinct_keys=len(first), already_stored=already, failed=failed)
        if failed:
            continue
        for key, (seq, row) in first.items():
            if key not in held:
                held.add(key)
                inserted[key] = (bd, seq, row)
    return inserted, stats


def redelivered(valid, stored_rows):
    """{batch_date: (repeated_rows, verdict_changed)}; stored_rows = {key: verdict}."""
    inserted, _ = sequential_load(valid, list(stored_rows))
    kept = {k: (None, None, v) for k, v in stored_rows.items()}
    kept.update({k: (bd, seq, row[4]) for k, (bd, seq, row) in inserted.items()})
    out = {}
    for bd, seq, row in valid:
        key = (normalize(row[0]), row[5], row[6])
        if key not in kept:
            continue
        kbd, kseq, verdict = kept[key]
        if (kbd, kseq) == (bd, seq):
            continue
        rep, chg = out.get(bd, (0, 0))
        out[bd] = (rep + 1, chg + (row[4] != verdict))
    return out
