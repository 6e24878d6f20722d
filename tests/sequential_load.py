"""A literal file-by-file loader in plain Python, for checking the Spark load.

It follows the insert-only rules one file at a time over small inputs, with
no cleverness, so that the set-based Spark plan can be compared against it.
"""

from __future__ import annotations

from collections import defaultdict


def k(v):
    """Text match key: trailing spaces removed, lower-cased; NULL stays NULL."""
    return None if v is None else v.rstrip(" ").lower()


def pid(v):
    return None if v is None else v.rstrip(" ")


def load_sequentially(staged, files, star, null_safe=False, by_country=False, dims_only_last=False):
    """Load ``staged`` rows file by file.

    staged: list of dicts with staging columns (name, status, ...) and feed_file.
    files: list of (feed_file, extract_ok) in load order.
    star: dict of lists of dicts for passenger, airport, flight_info, flight.
    Returns (final tables, per-file audit dict).
    """
    P = {pid(r["passenger_id"]) for r in star["passenger"] if r["passenger_id"] is not None}
    A = [dict(r) for r in star["airport"]]
    FI = [dict(r) for r in star["flight_info"]]
    FL = {(pid(r["passenger_id"]), r["airport_id"], r["flight_info_id"]) for r in star["flight"]}
    counts = {t: len(star[t]) for t in ("passenger", "airport", "flight_info", "flight")}
    next_a = max([r["airport_id"] for r in A], default=0)
    next_fi = max([r["flight_info_id"] for r in FI], default=0)
    by_file = defaultdict(list)
    for r in staged:
        by_file[r["feed_file"]].append(r)
    audit = {}
    for i, (f, ok) in enumerate(files):
        rows = by_file.get(f, [])
        if not ok:
            audit[f] = ("rejected_extract", 0, 0, 0, 0)
            continue
        versions = {
            (pid(r["passenger_id"]), k(r["first_name"]), k(r["last_name"]), k(r["gender"]), r["age"], k(r["nationality"]))
            for r in rows
            if r["passenger_id"] is not None
        }
        new_p = [v for v in versions if v[0] not in P]
        ids = [v[0] for v in new_p]
        if len(ids) != len(set(ids)):
            audit[f] = ("rejected_conflict", 0, 0, 0, 0)
            continue
        P.update(ids)
        # airports
        airports = {
            (k(r["name"]), k(r["country_code"]), k(r["country_name"]), k(r["airport_continent"]), k(r["continents"]))
            for r in rows
            if r["name"] is not None
        }
        if by_country:
            stored = {(k(a["name"]), k(a["country_name"])) for a in A if a["country_name"] is not None}
            new_a = [a for a in airports if a[2] is None or (a[0], a[2]) not in stored]
        else:
            stored = {k(a["name"]) for a in A}
            new_a = [a for a in airports if a[0] not in stored]
        for a in sorted(new_a, key=lambda t: tuple((x is not None, x) for x in t)):
            next_a += 1
            A.append({"airport_id": next_a, "name": a[0], "country_name": a[2], "_k": True})
        # flight info
        flights = {
            (k(r["pilot_name"]), r["departure_date"], k(r["arrival_airport"]), k(r["status"]))
            for r in rows
            if r["pilot_name"] is not None
        }

        def fkey(x):
            return (k(x["pilot_name"]), x["departure_date"], k(x["arrival_airport"]), k(x["status"]))

        stored_f = {fkey(x) for x in FI}
        new_f = []
        for fl in flights:
            if null_safe:
                match = fl in stored_f
            else:
                match = None not in fl and fl in stored_f
            if not match:
                new_f.append(fl)
        for fl in new_f:
            next_fi += 1
            FI.append({"flight_info_id": next_fi, "pilot_name": fl[0], "departure_date": fl[1],
                       "arrival_airport": fl[2], "status": fl[3]})
        a_index = defaultdict(list)
        for a in A:
            if by_country:
                if a["country_name"] is not None:
                    a_index[(k(a["name"]), k(a["country_name"]))].append(a["airport_id"])
            else:
                a_index[k(a["name"])].append(a["airport_id"])
        f_index = defaultdict(list)
        for x in FI:
            f_index[fkey(x)].append(x["flight_info_id"])
        added_fl = 0
        if not (dims_only_last and i == len(files) - 1):
            for r in rows:
                if r["passenger_id"] is None or r["name"] is None:
                    continue
                if by_country:
                    if r["country_name"] is None:
                        continue
                    aids = a_index.get((k(r["name"]), k(r["country_name"])), [])
                else:
                    aids = a_index.get(k(r["name"]), [])
                key = (k(r["pilot_name"]), r["departure_date"], k(r["arrival_airport"]), k(r["status"]))
                if None in key:
                    continue
                fids = f_index.get(key, [])
                for a in aids:
                    for fi in fids:
                        t = (pid(r["passenger_id"]), a, fi)
                        if t not in FL:
                            FL.add(t)
                            added_fl += 1
        counts["passenger"] += len(new_p)
        counts["airport"] += len(new_a)
        counts["flight_info"] += len(new_f)
        counts["flight"] += added_fl
        audit[f] = ("loaded", len(new_p), len(new_a), len(new_f), added_fl)
    return counts, audit
