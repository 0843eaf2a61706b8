"""Plain-Python versions of some jobs, written for clarity, to test the
Spark plans against on small inputs."""

from __future__ import annotations

import json

from mise.schemas import REPORT_WIDTHS


def _cell(v):
    return v


def parse_page(body: str, report: str):
    """(reason, rows) for one page body; rows are lists of text cells."""
    try:
        obj = json.loads(body, parse_float=str, parse_int=str,
                         parse_constant=str)
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    rows = obj.get("aaData")
    if not isinstance(rows, list) or not all(isinstance(r, list) for r in rows):
        return "no_aadata", None
    width = REPORT_WIDTHS[report]
    if any(len(r) > width for r in rows):
        return "too_wide", None
    out = []
    for r in rows:
        cells = []
        for v in r:
            if v is None:
                cells.append(None)
            elif isinstance(v, bool):
                cells.append("true" if v else "false")
            elif isinstance(v, str):
                cells.append(v)
            else:
                cells.append(json.dumps(v, ensure_ascii=False, separators=(",", ":")))
        out.append(cells + [None] * (width - len(r)))
    return None, out


def bind(pages):
    """pages: iterable of dicts with page_file, report, branch_code, landed_at, body."""
    first = {}
    for p in pages:
        reason, rows = parse_page(p["body"], p["report"])
        if reason is not None:
            continue
        cur = first.get(p["page_file"])
        if cur is None or p["landed_at"] < cur[0]["landed_at"]:
            first[p["page_file"]] = (p, rows)
    out = []
    for page_file, (p, rows) in first.items():
        for i, cells in enumerate(rows):
            out.append((page_file, p["report"], p["branch_code"], p["landed_at"], i, tuple(cells)))
    return out


def quarantine(pages):
    seen = {}
    for p in pages:
        reason, _ = parse_page(p["body"], p["report"])
        if reason is not None:
            seen[(p["page_file"], p["landed_at"])] = (p["page_file"], p["landed_at"], p["report"], p["branch_code"], reason)
    return list(seen.values())


def upsert(base, candidates, key):
    """base, candidates: lists of dicts of one report table."""
    winners = {}
    for c in candidates:
        if c[key] is None:
            continue
        k = (c["branch_code"], c[key])
        order = (c["landed_at"], c["src_file"], c["src_pos"])
        if k not in winners or order > winners[k][0]:
            winners[k] = (order, c)
    cand_src = {(c["src_file"], c["src_pos"]) for c in candidates}
    out = [
        b for b in base
        if not (b[key] is not None and (b["branch_code"], b[key]) in winners)
        and (b["src_file"], b["src_pos"]) not in cand_src
    ]
    out += [c for _, c in winners.values()]
    out += [c for c in candidates if c[key] is None]
    return out
