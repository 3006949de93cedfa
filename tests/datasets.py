"""Small test datasets. All rows and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

GUEST_USER_ID = 7
BASE_TIMESTAMP = datetime(2025, 1, 8, 12)


def make_arrow_table(name: str, rows) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with key skew, extreme ids, duplicates, nulls, NaN and malformed text.

    The guest user is a hot key that accounts for a third of the ratings.
    """
    rng = random.Random(11)
    users = [-(2**63), -5, 0, 2**40 + 1, 2**63 - 1, *range(100, 140)]
    movies = [-(2**63), -9, 0, 2**53 + 1, 2**63 - 1, *range(200, 230)]

    def make_rating(user_id, movie_id):
        stars = 3 + (movie_id % 3 - 1) + (user_id % 2 - 0.5) * (movie_id % 2 * 2 - 1)
        stars = min(5.0, max(0.5, stars + rng.choice([-1, -0.5, 0, 0, 0.5, 1])))
        rated_at = datetime(2019, 1, 1) + timedelta(hours=rng.randrange(35_000))
        return user_id, movie_id, stars, rng.choice([rated_at] * 30 + [None])

    def make_invalid_ratings():
        return [
            (None, 200, 4.0, BASE_TIMESTAMP),
            (100, None, 4.0, BASE_TIMESTAMP),
            (None, None, None, None),
            *(
                (101, 201, value, BASE_TIMESTAMP)
                for value in (None, math.nan, math.inf, -math.inf)
            ),
            (999, 998, math.nan, None),
        ]

    ratings = [
        make_rating(u, m)
        for u in users
        for m in rng.sample(movies, rng.randint(14, 34))
    ]
    ratings += [make_rating(GUEST_USER_ID, rng.choice(movies[:12])) for _ in range(400)]
    ratings += (
        [(GUEST_USER_ID, 200, 3.0, BASE_TIMESTAMP)] * 150
        + rng.sample(ratings, 20)
        + make_invalid_ratings() * 2
    )
    ratings += [(50, 300 + n, 2.0 + n % 3, BASE_TIMESTAMP) for n in range(40)]
    ratings += [(51, 400, 3.7, None)] * 3 + [(52, 401, 6.0, datetime(1970, 1, 1))]
    ratings += [
        (53, 200, 0.0, datetime(2020, 12, 31, 23, 59, 59)),
        (54, 200, -1.25, BASE_TIMESTAMP),
    ]
    rng.shuffle(ratings)

    probes = [make_rating(rng.choice(users), rng.choice(movies)) for _ in range(150)]
    probes += (
        probes[:5]
        + make_invalid_ratings()
        + [make_rating(900, 200), make_rating(100, 901), make_rating(900, 901)]
    )

    feed_users = [GUEST_USER_ID, *users[:8], 800, 801]
    events = [
        make_rating(rng.choice(feed_users), rng.choice(movies)) for _ in range(200)
    ]
    events += make_invalid_ratings() + [
        make_rating(802, 902),
        (GUEST_USER_ID, 200, 1.0, BASE_TIMESTAMP),
        (GUEST_USER_ID, 200, 2.0, BASE_TIMESTAMP),
    ]
    sunday_night = datetime(2025, 1, 5, 23, 59)
    events += [(51, 400, 1.0, None), (52, 401, 1.0, None), (53, 200, 0.5, sunday_night)]
    feed = [
        (event_id, *event, BASE_TIMESTAMP + timedelta(minutes=rng.randrange(5_000)))
        for event_id, event in zip(
            rng.sample(range(-500, 500), len(events)), events, strict=True
        )
    ]
    feed += rng.sample(feed, 30) + [feed[0]] * 80
    rng.shuffle(feed)

    titles = [
        None,
        "",
        " Padded ",
        "Twin",
        "Twin",
        "twin",
        "Ame\u0301lie",
        "Amélie",
        "Ａ",
        "😀",
    ]
    genres = [
        None,
        "",
        "|",
        "Drama",
        " drama |DRAMA|",
        "Comedy|Drama",
        "Épic|épic",
        "\tNoir",
    ]
    movie_rows = [
        (m, titles[n % 10], genres[n % 8]) for n, m in enumerate([*movies[2:], 5_000])
    ]

    lines = ["\ufeff55::200::1::0"]
    lines += [
        f"{u}::{m}::{r:g}::{rng.randrange(3) * 10**9}"
        for u, m, r, _ in ratings[:600]
        if r
    ]
    lines += [
        "",
        "   ",
        "\t",
        "user::movie::rating::time",
        "1::2::3",
        "1::2::3::4::",
        "1:::2::3::4",
        "::::::",
        "1::2::3,5::4",
        "1::2::3.::4",
        "1::2::100::4",
        "1::2::４::4",
        "1::2::3::1500000000000",
        "1::2::3::4\u2028",
        "\t1::2::3::4",
        '1::"2::3::4',
        "1234567890123456789::2::3::4",
        "999999999999999999::200::99.125::9999999999",
        " 0055 :: 200 ::3.70:: 0 ",
        "55::200::3.7::0",
        "55::200::3.7::0",
    ]
    file_names = ["a.dat", "_b c=é.dat", "A.dat"]
    rating_lines = [
        (n * 3 - 9, file_names[n % 3], line) for n, line in enumerate(lines)
    ]
    rating_lines.append((10**6, "only-junk.dat", "junk"))

    movie_lines = [
        "\ufeff200::A byte order mark::",
        "200::Zebra (1999)::Drama",
        "200::Apple (1999)::Noir",
        " 0200 ::Apple (1999)::Comedy",
        "201::a::b::c",
        "202::a:::b",
        "203::Only a title",
        "204",
        '205:: "Quoted", é\\ \t::',
        "x::a::b",
        "-9::a::b",
        "::a::b",
        "",
    ]
    return {
        "ratings": ratings,
        "movies": movie_rows,
        "probe_ratings": [(n - 3, *probe) for n, probe in enumerate(probes)],
        "rating_feed": feed,
        "rating_lines": rating_lines,
        "movie_lines": list(enumerate(movie_lines)),
    }


def make_uniform_tables() -> dict[str, list[tuple]]:
    """Build tables with identical ratings, so all variances are zero and all rankings tie."""
    ratings = [
        (user, movie, 3.5, BASE_TIMESTAMP) for user in range(4) for movie in range(3)
    ]
    return {
        "ratings": ratings,
        "probe_ratings": [(1, 0, 0, 3.5, BASE_TIMESTAMP)],
        "rating_feed": [(1, 9, 0, 3.5, BASE_TIMESTAMP, BASE_TIMESTAMP)],
        "rating_lines": [
            (n, "a", f"{u}::{m}::{r}::0") for n, (u, m, r, _) in enumerate(ratings)
        ],
    }
