"""Plain-Python versions of the line jobs, used to check the Spark plans.

Written independently of the Spark code: one loop per file in line order,
using Python's own integer parsing (which also reads Unicode digits).
"""

from __future__ import annotations

import re
from collections import defaultdict

_SHAPE = re.compile("[+-]?[0-9\u0080-\uffff]+")
JOB_FIELDS = {"exit_lane": [0, 3, 4], "speeding": [0, 1, 2, 3, 5, 6], "vehicle_speed": [0, 1, 3, 2, 6]}


def parse_int(text):
    if text is None or not _SHAPE.fullmatch(text):
        return None
    body = text.lstrip("+-")
    if not all(ch.isdecimal() and ord(ch) < 0x10000 for ch in body):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


def fields(line):
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(",")
    return [parse_int(parts[i]) if i < len(parts) else None for i in range(8)]


def by_file(rows):
    files = defaultdict(list)
    for r in rows:
        files[r["file_name"]].append(r)
    for f in files.values():
        f.sort(key=lambda r: r["line_no"])
    return files


def validation(rows):
    out = []
    for name, lines in by_file(rows).items():
        parsed = [fields(r["line"]) for r in lines]
        for job, idx in JOB_FIELDS.items():
            bad = [r["line_no"] for r, p in zip(lines, parsed) if any(p[i] is None for i in idx)]
            out.append((name, job, len(lines), len(bad), min(bad) if bad else None, not bad))
    return out


def typed(rows):
    out = []
    for r in rows:
        p = fields(r["line"])
        if all(v is not None for v in p[:7]):
            out.append((r["file_name"], r["line_no"], *p))
    return out


def quarantine(rows):
    out = []
    for r in rows:
        p = fields(r["line"])
        bad = [i for i in range(7) if p[i] is None]
        if bad:
            out.append((r["file_name"], r["line_no"], r["line"], bad))
    return out


def _passing(lines, job):
    parsed = [fields(r["line"]) for r in lines]
    if any(any(p[i] is None for i in JOB_FIELDS[job]) for p in parsed):
        return None
    return [(p, r["line_no"]) for p, r in zip(parsed, lines)]


def exit_lane_job(rows):
    out = []
    for name, lines in by_file(rows).items():
        run = _passing(lines, "exit_lane")
        if run is None:
            continue
        groups = defaultdict(list)
        for p, n in run:
            if p[4] == 4:
                groups[p[0] // 3600 * 3600].append((p[0], n, p))
        for w, g in groups.items():
            g.sort(key=lambda x: (x[0], x[1]))
            first = g[0][2]
            out.append((name, w, first[0], first[3], first[4], len(g)))
    return out


def speeding_job(rows, window_s=600, limit=60, lo=2, hi=7):
    out = []
    for name, lines in by_file(rows).items():
        run = _passing(lines, "speeding")
        if run is None:
            continue
        groups = defaultdict(list)
        for p, n in run:
            if p[5] == 0 and lo <= p[6] <= hi and p[2] > limit:
                groups[p[0] // window_s * window_s].append((p[0], n, p))
        for w, g in groups.items():
            g.sort(key=lambda x: (x[0], x[1]))
            vids = "[" + "-".join(str(x[2][1]) for x in g) + "]"
            out.append((name, w, g[0][0], g[0][2][3], len(g), vids))
    return out


def vehicle_speed_job(rows, segment=5):
    out = []
    for name, lines in by_file(rows).items():
        run = _passing(lines, "vehicle_speed")
        if run is None:
            continue
        groups = defaultdict(list)
        for p, n in run:
            if p[6] == segment:
                groups[(p[0] // 3600 * 3600, p[1])].append((p[0], n, p))
        per_hour = defaultdict(list)
        for (w, vid), g in groups.items():
            g.sort(key=lambda x: (x[0], x[1]))
            total = sum(x[2][2] for x in g)
            avg = int(total / len(g)) if total >= 0 else -int(-total / len(g))
            per_hour[w].append([name, w, vid, g[0][2][3], avg, False])
        for w, hour_rows in per_hour.items():
            best = min(hour_rows, key=lambda r: (-r[4], r[2]))
            best[5] = True
            out.extend(tuple(r) for r in hour_rows)
    return out


def profile(rows):
    out = []
    for name, lines in by_file(rows).items():
        n_blank = sum(1 for r in lines if r["line"] in ("", "\r"))
        n_rep = sum(1 for a, b in zip(lines, lines[1:]) if b["line_no"] == a["line_no"] + 1 and a["line"].removesuffix("\r") == b["line"].removesuffix("\r"))
        valid_times = []
        for r in lines:
            p = fields(r["line"])
            if all(v is not None for v in p[:7]):
                valid_times.append(p[0])
        ooo, top = 0, None
        for t in valid_times:
            if top is not None and t < top:
                ooo += 1
            top = t if top is None else max(top, t)
        out.append((name, lines[0]["landed_at"], len(lines), n_blank, n_rep, len(valid_times),
                    min(valid_times) if valid_times else None, max(valid_times) if valid_times else None, ooo))
    return out


def batch_run(rows):
    written = defaultdict(int)
    for job, run in (("exit_lane", exit_lane_job), ("speeding", speeding_job), ("vehicle_speed", vehicle_speed_job)):
        for r in run(rows):
            written[r[0], job] += 1
    out = []
    for name, lines in by_file(rows).items():
        for job, idx in JOB_FIELDS.items():
            bad = [(r["line_no"], i) for r in lines for p in [fields(r["line"])] for i in idx if p[i] is None]
            out.append((name, job, not bad, *(bad[0] if bad else (None, None)), written[name, job]))
    return out


def daily_load(rows):
    days = defaultdict(lambda: (set(), [0, 0]))
    for r in rows:
        files, counts = days[r["landed_at"].date()]
        files.add(r["file_name"])
        counts[not all(v is not None for v in fields(r["line"])[:7])] += 1
    return [(day, len(files), *counts) for day, (files, counts) in days.items()]
