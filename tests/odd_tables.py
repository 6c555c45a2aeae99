"""Small versions of the standard tables that cover edge cases. All rows, including corrupted ones, are synthetic."""

import random
from datetime import UTC, datetime
from itertools import count
from math import inf, nan

from tests.builders import (
    at,
    catalog_text,
    corners,
    element_lines,
    element_set,
    reference_states,
    overwrite_at,
    position_fix,
)

UNUSUAL_ORBITS = {
    "circular and nearly equatorial": element_lines(
        11, inclination=0.001, eccentricity=0
    ),
    "polar": element_lines(12, inclination=90.0, motion=14.2),
    "nearly retrograde equatorial": element_lines(13, inclination=179.9),
    "eccentric": element_lines(14, eccentricity=0.42, motion=6.5, bstar=3e-4),
    "perigee under 220 km": element_lines(
        15, motion=16.2, eccentricity=0.004, bstar=1e-4
    ),
    "perigee under 156 km": element_lines(
        16, motion=15.5, eccentricity=0.041, bstar=1e-5
    ),
    "perigee under 98 km": element_lines(
        17, motion=14.0, eccentricity=0.112, bstar=1e-7
    ),
    "perigee underground": element_lines(18, motion=12.0, eccentricity=0.3),
    "decays on the second day": element_lines(19, motion=16.3, bstar=8e-4),
    "decays after some weeks": element_lines(20, motion=15.9, bstar=1e-3),
    "negative drag": element_lines("A0021", bstar=-2e-4, epoch=at(days=2)),
    "decades old": element_lines(
        22, datetime(1976, 2, 28, 5, tzinfo=UTC), motion=12.4, bstar=1e-4
    ),
    "underground": element_lines(23, motion=18.5),
    "no mean motion": element_lines(24, motion=0),
    "parabolic": element_lines(25, eccentricity=0.9999999, motion=13.0),
    "geostationary": element_lines(26, inclination=0.05, motion=1.0027),
    "half-day": element_lines(
        27, inclination=63.4, eccentricity=0.7, perigee=270, motion=2.0056
    ),
}


def _ordinary_orbits(rng, n):
    angles = (
        {name: rng.uniform(0, 360) for name in ("raan", "perigee", "anomaly")}
        for _ in range(n)
    )
    return [
        {
            "inclination": rng.uniform(20, 110),
            "motion": rng.uniform(13, 15.4),
            "bstar": 1e-4,
            **a,
        }
        for a in angles
    ]


def _malformed_pairs():
    line1, line2 = element_lines(99)
    return [
        (line1[:40], line2),
        (line2, line1),
        (overwrite_at(line1, 24, ","), line2),
        (line1, overwrite_at(line2, 7, "8")),
        (line1, overwrite_at(line2, 28, "\N{ARABIC-INDIC DIGIT THREE}")),
        (line1, overwrite_at(line2, 53, "        NaN")),
        (line1[:68], line2 + "  trailing words"),
        (overwrite_at(line1, 12, "\N{SATELLITE}"), overwrite_at(line2, 69, "x")),
    ]


def _catalog_files(rng):
    tles = [
        element_lines(100 + k, at(hours=-k), **orbit)
        for k, orbit in enumerate(_ordinary_orbits(rng, 12))
    ]
    file_contents = {
        "dump.txt": catalog_text([*tles, *UNUSUAL_ORBITS.values()]),
        "Copies + more.txt": catalog_text([tles[0]] * 3 + tles[:2], "\r\n")
        + "  \r\n\r\n",
        "damaged 100%.txt": catalog_text(_malformed_pairs()) + tles[1][0] + "\r",
        "titled.txt": catalog_text(
            [("0  Alpha ",), tles[2], ("0 Beta",), tles[3], ("",), tles[4]]
        ).rstrip(),
        "\N{GREEK SMALL LETTER ALPHA}.txt": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + catalog_text(tles[5:7]),
        "_hidden/../odd:name.gz": catalog_text(tles[7:8]),
        "empty.txt": "",
        "blank.txt": " \n\n  ",
        "tab.txt": "\t\n",
    }
    return [
        (name, at(minutes=-k), text)
        for k, (name, text) in enumerate(file_contents.items())
    ]


def _element_sets(rng, orbits):
    ids, rows = count(1), []

    def add_element_set(object_id, epoch, delay_h=1.0, provider="north", **elements):
        received_at = epoch + (at(hours=delay_h) - at())
        rows.append(
            element_set(
                next(ids),
                object_id,
                element_lines(7, epoch, **elements),
                received_at,
                provider,
            )
        )

    for object_id, orbit in enumerate(orbits):
        for day in (-9.5, -7, -3, -0.25, 0.5, 1, 2.75)[object_id % 3 :]:
            perturbed_orbit = orbit | {
                "motion": orbit["motion"] + 0.002 * rng.uniform(-2, 1) * (object_id % 2)
            }
            delay_h, provider = rng.choice([-2, 1, 24, 30]), rng.choice(
                [" North", "south ", "", None]
            )
            add_element_set(
                object_id, at(days=day), delay_h, provider, **perturbed_orbit
            )
    for _ in range(300):
        epoch, delay_h = at(minutes=rng.randrange(-200, 400)), rng.choice([0.1, 1])
        add_element_set(
            1, epoch, delay_h, **orbits[1] | {"motion": rng.uniform(14, 14.01)}
        )
    for offset_deg, object_ids in {
        0: (20, 21, 24, 27),
        0.03: (22, 26, 28),
        0.07: (-25,),
        0.5: (23,),
    }.items():
        for object_id in object_ids:
            add_element_set(
                object_id, at(hours=-6), anomaly=40 + offset_deg, raan=10 + offset_deg
            )
    for object_id, days in ((30, -7), (31, -3), (32, -6), (33, -400), (34, 9)):
        add_element_set(object_id, at(days=days), raan=object_id * 10)
    rows += [
        element_set(next(ids), 40 + k, lines)
        for k, lines in enumerate(UNUSUAL_ORBITS.values())
    ]
    rows += [
        element_set(next(ids), 2, lines)
        for lines in [*_malformed_pairs(), (None, None), ("", "")]
    ]
    rows += [
        element_set(next(ids), None, element_lines()),
        element_set(next(ids), 3, element_lines(motion=0)),
    ]
    return rows + rng.choices(rows, k=40)


def _position_fixes(rng, element_sets):
    ids = count(1)
    tle_by_object = {
        row[1]: row[4:]
        for row in element_sets
        if row[1] in (0, 1, 4, 5, 20, 22, 43, 48)
    }
    arc_offsets_s = (0, 0, 30, 60, 150, 241, 541, 842)
    seconds = [
        start + offset
        for start in (0, 3_590, 86_340, 200_000.5)
        for offset in arc_offsets_s
    ]
    rows = []
    for state in reference_states(
        list(tle_by_object.values()), [at(seconds=s) for s in seconds]
    ).itertuples():
        frame, x, y = rng.choice(
            [(" TEME", state.x_km, state.y_km), ("ecef ", state.xe, state.ye)]
        )
        position = (x + rng.choice([0.1, 20, 40]), y, state.z_km)
        object_id = rng.choice([list(tle_by_object)[state.n]] * 4 + [None])
        delay_s = rng.choice([0, 5, 900, 3600, 3600, 3601, -1, 100_000])
        rows.append(
            position_fix(
                next(ids), object_id, state.ts.to_pydatetime(), position, delay_s, frame
            )
        )
    positions = [
        (0, 6878.137, 0),
        (0, 0, 7000),
        (0, 0, -6000),
        (-500_000, 0, 0),
        (5999.9, 0, 0),
        (0, 0, 0),
        (7e6, 1e6, 0),
        (nan, 7000, 0),
        (7000, inf, 0),
        (7000, 0, None),
    ]
    for k, position in enumerate(positions):
        for frame in ("teme", "ecef", "j2000", None):
            rows.append(
                position_fix(next(ids), 900, at(minutes=k), position, frame=frame)
            )
    rows.append(position_fix(next(ids), 0, None, (7000, 0, 0)))
    rows.append(position_fix(next(ids), 55, at(hours=1), (42_164, 0, 0)))
    rows.append(
        (
            next(ids),
            0,
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
            at(),
            "teme",
            7000,
            0,
            1,
            nan,
            1,
            None,
        )
    )
    return rows + rng.choices(rows, k=40)


def _regions():
    return [
        corners(-30, 45, -100, 90),
        corners(-30, 45, -100, 90),
        corners(60, 90, -180, 180),
        corners(0, 0, 90, 90),
        corners(100, 120, 200, 400),
        corners(-1e300, -50, 170, 1e300),
        [(-40, -170), (-10, 170), (-20, 0), (-35, 10), (nan, None)],
        [(0, 0), (10, 10), (20, 20), (40, 40)],
        [(0, -60), (50, -30), (0, 0), (10, -30)],
        corners(0, 10, 0, 10)[:3],
        [(0, 0), None, (1, 1), (2, 2)],
        corners(0, nan, 0, 10),
        corners(0, 10, None, inf),
        [],
        None,
    ]


def _run_requests():
    wide, polar = _regions()[0], _regions()[2]
    request_params = [
        ("dump.txt", 120, 1.1, [wide, wide, polar], 14),
        ("dump.txt", 0.1, 0.0101, [wide], 2),
        ("dump.txt", 7, 0.01, [wide], None),
        ("Copies + more.txt", 3600, 1e-9, [corners(-90, 90, -180, 180)], 2**31 - 1),
        ("damaged 100%.txt", 600, 1, [polar, wide], 8),
        ("dump.txt", 60, 1, [wide], 0),
        ("dump.txt", 60, 1, [wide], -3),
        ("dump.txt", 60, 0.1, [], None),
        ("dump.txt", 60, 0.1, None, None),
        ("dump.txt", 60, 0.1, _regions(), None),
        ("empty.txt", 60, 0.1, [wide], None),
        ("DUMP.txt", 60, 0.1, [None], None),
        *(("dump.txt", step, 1, [wide], 1) for step in (0, -60, 4e-7, nan, inf)),
        *(("dump.txt", 60, days, [wide], 1) for days in (0, -1, nan, -inf)),
    ]
    return [
        (k - 2, name, at(seconds=k * 0.123457), *rest, k)
        for k, (name, *rest) in enumerate(request_params)
    ]


def _ground_points(rng):
    coords = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(60)]
    coords += [
        (-30, -150),
        (70, 100),
        (70 + 1e-9, 0),
        (0, 90),
        (90, 180),
        (-90, -180),
        (10, 350),
        (110, 300),
    ]
    coords += [(nan, 0), (0, nan), (None, 0), (0, None), (-inf, inf)]
    timestamps = [at(), at(seconds=59.999999), at(minutes=31), at(days=-3), None]
    return [
        (k, ts, *coord)
        for k, (ts, coord) in enumerate(
            (ts, coord) for ts in timestamps for coord in coords
        )
    ]


def make_edge_case_tables():
    rng = random.Random(5)
    element_sets = _element_sets(rng, _ordinary_orbits(rng, 8))
    operators = ["Acme", " acme ", "", None, "Unknown", "Orbita"]
    types = ["payload", "debris", "Debris", None]
    return {
        "catalog_files": _catalog_files(rng),
        "catalog_archive": [
            (700, "ond\n\nlone\rreturn\né  \n \r\n"),
            (-3, "first\r"),
            (5, ""),
            (9, "\nsec"),
        ],
        "element_sets": element_sets,
        "position_fixes": _position_fixes(rng, element_sets),
        "space_objects": [
            (k, f"OBJ {k}" if k % 4 else None, operators[k % 6], types[k % 4])
            for k in range(1, 45)
        ],
        "run_requests": _run_requests(),
        "ground_points": _ground_points(rng),
        "watch_regions": [(k, None, region) for k, region in enumerate(_regions())],
        "ground_stations": [
            (1, "pole", 90, 0, 2.8, 5),
            (2, "date line", -15, 180, None, nan),
            (3, "looks down", 45, -70, 4, -40),
            (4, "sees all", 0, 0, inf, -90),
            (5, "zenith only", 10, 10, 0, 95),
            (6, "in orbit", 20, 100, 900, -20),
            (7, "nowhere", None, 0, 0, 0),
            (8, "off the map", 91, nan, 0, 0),
        ],
    }
