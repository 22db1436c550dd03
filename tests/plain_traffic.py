"""Traffic results worked out report by report in plain Python, to compare queries with."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations


def by_vehicle(reports):
    """Each vehicle's reports by time, then arrival."""
    own = defaultdict(list)
    for r in sorted(reports, key=lambda r: (r.time_s, r.report_id)):
        own[r.vid].append(r)
    return own


def runs(reports, gap_s):
    """Reports in order, cut after each pause of more than ``gap_s`` seconds."""
    out = []
    for r in reports:
        if out and r.time_s - out[-1][-1].time_s <= gap_s:
            out[-1].append(r)
        else:
            out.append([r])
    return out


def trips(reports):
    return [trip for own in by_vehicle(reports).values() for trip in runs(own, 60)]


def vehicle_trips(reports):
    return {(t[0].vid, t[0].time_s, t[-1].time_s, t[0].xway, t[0].seg, t[-1].xway, t[-1].seg, len(t)) for t in trips(reports)}


def section_speed_control(reports):
    inside = defaultdict(list)
    for own in by_vehicle(reports).values():
        for r in own:
            if r.dir == 0 and 2 <= r.seg <= 7 and r.pos is not None:
                inside[r.vid, r.xway].append(r)
    out = set()
    for (vid, xway), own in inside.items():
        for run in runs(own, 120):
            first, last = run[0], run[-1]
            if (first.seg, last.seg) == (2, 7) and last.time_s > first.time_s:
                feet, seconds = (last.pos - first.pos) * 3600, (last.time_s - first.time_s) * 5280
                if feet > 60 * seconds:
                    out.add((vid, xway, first.time_s, last.time_s, feet // seconds))
    return out


def speeds(reports, window_s):
    """Speeds per (xway, dir, seg, window start)."""
    out = defaultdict(list)
    for r in reports:
        if r.speed is not None:
            out[r.xway, r.dir, r.seg, r.time_s // window_s * window_s].append(r.speed)
    return out


def congestion_episodes(reports):
    slow = {k: v for k, v in speeds(reports, 300).items() if sum(v) < 40 * len(v)}
    out = set()
    for xway, direction, seg, start in slow:
        if (xway, direction, seg, start - 300) not in slow:
            spell = [start]
            while (xway, direction, seg, spell[-1] + 300) in slow:
                spell.append(spell[-1] + 300)
            own = [slow[xway, direction, seg, w] for w in spell]
            out.add((xway, direction, seg, start, spell[-1] + 300, len(spell), sum(map(len, own)), min(sum(v) // len(v) for v in own)))
    return out


def entry_conditions(reports):
    traffic = defaultdict(dict)
    for (*road, start), own in speeds(reports, 300).items():
        traffic[tuple(road)][start] = (start, len(own), sum(own) // len(own))
    out = set()
    for trip in trips(reports):
        first = trip[0]
        known = [w for w in traffic[first.xway, first.dir, first.seg] if w + 300 <= first.time_s]
        met = traffic[first.xway, first.dir, first.seg][max(known)] if known else (None, None, None)
        out.add((first.vid, first.time_s, first.xway, first.dir, first.seg, *met))
    return out


def trip_matrix(reports):
    groups = defaultdict(list)
    for t in trips(reports):
        entry, leave, hour = (t[0].xway, t[0].seg), (t[-1].xway, t[-1].seg), t[0].time_s // 3600 * 3600
        for a in (entry, (None, None)):
            for b in (leave, (None, None)):
                for c in (hour, None):
                    groups[(*a, *b, c)].append(t[-1].time_s - t[0].time_s)
    return {(*key, len(own), sum(own) // len(own)) for key, own in groups.items()}


def congestion_fronts(reports):
    slow = {k: len(v) for k, v in speeds(reports, 300).items() if sum(v) < 40 * len(v)}
    out, seen = set(), set()
    for cell in slow:
        if cell in seen:
            continue
        front, edge = [], [cell]
        seen.add(cell)
        while edge:  # flood fill
            xway, direction, seg, start = at = edge.pop()
            front.append(at)
            for near in ((seg + 1, start), (seg - 1, start), (seg, start + 300), (seg, start - 300)):
                if (other := (xway, direction, *near)) in slow and other not in seen:
                    seen.add(other)
                    edge.append(other)
        start, seg = min((c[3], c[2]) for c in front)
        segs = [c[2] for c in front]
        out.add((*cell[:2], start, seg, max(c[3] for c in front) + 300, min(segs), max(segs), len(front), sum(slow[c] for c in front)))
    return out


def speed_change_points(reports):
    """Tries every division; only for few hours a segment."""
    hours = defaultdict(dict)
    for (*road, start), own in speeds(reports, 3600).items():
        hours[tuple(road)][start] = own
    out = set()
    for road, own in hours.items():
        starts = sorted(own)
        options = []
        for n in range(len(starts)):
            for cuts in combinations(range(1, len(starts)), n):
                spells = [[v for s in starts[a:b] for v in own[s]] for a, b in zip((0, *cuts), (*cuts, len(starts)), strict=True)]
                cost = sum(sum(v * v for v in s) - sum(s) ** 2 / len(s) + 2000 for s in spells)
                options.append((round(cost, 6), n, cuts, [sum(s) // len(s) for s in spells]))
        _, _, cuts, means = min(options)
        out |= {(*road, starts[at], means[i], means[i + 1]) for i, at in enumerate(cuts)}
    return out


def route_travel_times(reports):
    mean = {k: sum(v) / len(v) for k, v in speeds(reports, 3600).items()}
    out = set()
    for xway, direction in {k[:2] for k in mean}:
        for depart in range(0, 86400, 3600):
            now = float(depart)
            for seg in range(100) if direction == 0 else range(99, -1, -1):
                hour = min(int(now // 3600), 23) * 3600
                known = [h for h in range(0, hour + 1, 3600) if mean.get((xway, direction, seg, h), 0) > 0]
                if not known:
                    now = None
                    break
                now += 3600 / mean[xway, direction, seg, known[-1]]
            out.add((xway, direction, depart, None if now is None else round(now - depart, 6)))
    return out


def convoys(reports):
    places = defaultdict(set)
    for r in reports:
        places[r.time_s // 30, r.xway, r.dir, r.seg].add(r.vid)
    shared = defaultdict(set)
    for (slot, *_), vehicles in places.items():
        for pair in combinations(sorted(vehicles), 2):
            shared[pair].add(slot)
    out = set()
    for pair, slots in shared.items():
        spell = []
        for slot in [*sorted(slots), float("inf")]:
            if spell and slot - spell[-1] > 4:
                if len(spell) >= 10:
                    out.add((*pair, spell[0] * 30, spell[-1] * 30 + 30, len(spell)))
                spell = []
            spell.append(slot)
    return out


def frequent_speeders(reports):
    """(from_hour, to_hour, vid): n for every vehicle, and (from_hour, to_hour): n."""
    per_hour = defaultdict(Counter)
    for r in reports:
        if r.dir == 0 and 2 <= r.seg <= 7 and (r.speed or 0) > 60:
            per_hour[r.time_s // 3600][r.vid] += 1
    out = {}
    for start in range(24):
        own = Counter()
        for end in range(start + 1, 25):
            own += per_hour[end - 1]
            out[start, end] = own.copy()
    return out


def arrivals(reports):
    """Reports in order of arrival, copies together."""
    groups = defaultdict(list)
    for r in reports:
        groups[r.report_id].append(r)
    return [groups[i] for i in sorted(groups)]


def silent_vehicles(reports):
    """Goes through the reports as they arrive, and after each looks for vehicles that have become silent."""
    latest, raised, stream_s = {}, set(), -1
    for r, *_ in arrivals(reports):
        if r.vid not in latest or r.time_s >= latest[r.vid].time_s:
            latest[r.vid] = r
        stream_s = max(stream_s, r.time_s)
        raised |= {(v.report_id, v.vid, v.time_s, v.xway, v.dir, v.seg) for v in latest.values()
                   if v.lane != 4 and stream_s - v.time_s > 120}
    return raised


def late_corrections(reports):
    counted, issued, watermark = defaultdict(list), defaultdict(list), -1

    def issue(window):
        first = min(counted[window], key=lambda r: (r.time_s, r.report_id))
        issued[window].append((first.time_s, first.xway, first.lane, len(counted[window])))

    for copies in arrivals(r for r in reports if r.lane == 4):
        time_s = copies[0].time_s
        window = time_s // 3600 * 3600
        late = window + 3600 <= watermark
        counted[window] += copies
        if late:
            issue(window)
        watermark = max(watermark, time_s)
        for other in sorted(counted):
            if not issued[other] and other + 3600 <= watermark:
                issue(other)
    for window in counted:
        if not issued[window]:
            issue(window)
    return {(window, i, *row) for window, rows in issued.items() for i, row in enumerate(rows, 1)}
