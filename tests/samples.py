"""Small input tables that cover edge cases.

All data here is synthetic, including the malformed files and API responses.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, datetime, timedelta

NEW_YEAR_TIMESTAMP = 1_704_067_200

_TITLE_IDS = [f"tt{number:0{width}d}" for number in range(1, 41) for width in (2, 7)]
_PERSON_IDS = [f"nm{number}" for number in range(1, 9)]
_NAMES = ["Kim", "Kim", "Ali", None, "", "Bo", "É", "Zed"]
_TEXTS = [
    None,
    "",
    "NA",
    ' "unclosed',
    "trailing ",
    "\\N",
    "tab\there",
    "é",
    "\uffee",
    "🎬 映画",
]


def movie(tconst: str, title_type: str | None = "movie") -> dict:
    return {"tconst": tconst, "title_type": title_type, "primary_title": tconst.upper()}


def make_response_body(
    movies: list[dict] | None = None, series: list[dict] | None = None
) -> str:
    return json.dumps({"movie_results": movies or [], "tv_results": series or []})


def make_manifest(files: dict[str, str | bytes]) -> str:
    contents = {
        name: text.encode() if isinstance(text, str) else text
        for name, text in files.items()
    }
    return "".join(
        f"{hashlib.md5(data).hexdigest()}  {name}\n" for name, data in contents.items()
    )


def make_landed_rows(files: dict[str, str | None]) -> list[tuple]:
    return [
        (
            path,
            path.rpartition("/")[2].split("_")[0].split(".")[0],
            datetime(2024, 1, 9),
            text,
        )
        for path, text in files.items()
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        **_make_title_tables(rng),
        **_make_rating_tables(rng),
        **_make_lookup_tables(rng),
        "landed_files": make_landed_rows(
            {**make_landing_files(), "bundles/d/ratings.csv": None}
        ),
        "release_files": make_landed_rows(_make_release_files()),
    }


def _make_release_files() -> dict[str, str]:
    """Return two valid bundles and one with no manifest. In each, user 2 is one row short of 150."""
    lines = ["header", *["1,1,4.5,0", ",2,,0"] * 150, *["2,1,3,0"] * 149, "cut"]
    bundle = {"links.csv": "header\n1,0042,\n", "ratings.csv": "\n".join(lines)}
    files = {
        f"releases/{batch}/{name}": text
        for batch in "abc"
        for name, text in bundle.items()
    }
    return files | {
        f"releases/{batch}/checksums.txt": make_manifest(bundle) for batch in "ab"
    }


def _make_title_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    title_types = (
        ["movie"] * 5
        + ["tvSeries", "tvMiniSeries"] * 2
        + ["Movie", "movie ", "short", None]
    )
    genres = [None, "", "Drama", "drama", "Drama,Drama", "Comedy,,Drama", "Comedy, War"]
    crew_lists = [None, "", "nm1", "nm2", "nm3,nm1,nm3", "nm2,,nm404", " nm1", ","]
    votes = [None, 0, 5, 49, 50, 50, 51, 999, 1000, 1000, 10**15 - 1]
    years = [None, 1990, 1991, 2019, 2020]
    return {
        "title_basics": [
            (
                tconst,
                choice(title_types),
                choice(_TEXTS),
                choice(_TEXTS),
                choice([None, 0, 1]),
                choice(years),
            )
            + (choice(years), choice([None, 50, 51, 90, 2**31 - 1]), choice(genres))
            for tconst in _TITLE_IDS[:-4]
        ],
        "title_ratings": [
            (tconst, choice([None, 1.0, 6.5, 10.0]), choice(votes))
            for tconst in _TITLE_IDS[8:]
        ],
        "title_akas": [
            (
                tconst,
                ordering,
                choice(_TEXTS),
                choice([None, "", "NA", "in", "IN", "US", "🎬", "\uffee"]),
            )
            + (
                choice([None, "", "en", "fr"]),
                None,
                choice([None, None, "", "a,b"]),
                choice([None, 1]),
            )
            for tconst in _TITLE_IDS[::3]
            for ordering in range(rng.randrange(12))
        ],
        "title_crew": [
            (tconst, choice(crew_lists), choice(crew_lists))
            for tconst in _TITLE_IDS[5:]
        ],
        "title_principals": [
            (
                tconst,
                -ordering,
                choice([*_PERSON_IDS, "nm404"]),
                choice(["actor", "actress", "Actor", None]),
            )
            + (choice(_TEXTS), '["Self"]')
            for tconst in _TITLE_IDS[::2]
            for ordering in range(rng.randrange(9))
        ],
        "name_basics": [
            (
                nconst,
                name,
                choice(years),
                None,
                None,
                choice([None, "", "tt01,tt01", "tt404,,tt02"]),
            )
            for nconst, name in zip(_PERSON_IDS, _NAMES, strict=True)
        ],
    }


def _make_rating_tables(rng: random.Random) -> dict[str, list]:
    large_id = 2**40
    # Row counts per (user, movie): a dense block, a chain that iterative pruning removes,
    # a skewed movie key and two disconnected components.
    row_counts = {
        (user_id, movie_id): 55
        for user_id in (1, 2, 3, large_id)
        for movie_id in (1, 2, 3, 4, 5, large_id)
    }
    row_counts |= {(10, 10): 75, (11, 10): 75, (11, 11): 75, (12, 11): 75, (12, 1): 75}
    row_counts |= {(user_id, 1): 1 for user_id in range(100, 400)} | {
        (-7, 70): 150,
        (70, -7): 2,
    }
    ratings = [None, 0.5, 1.0, 3.5, 4.5, 5.0]
    timestamps = [None, -1, 0, NEW_YEAR_TIMESTAMP - 1, NEW_YEAR_TIMESTAMP] + [
        1_600_000_001 + 90_001 * n for n in range(20)
    ]
    return {
        "user_ratings": [
            (*pair, rng.choice(ratings), rng.choice(timestamps))
            for pair, n_rows in row_counts.items()
            for _ in range(n_rows)
        ],
        "movie_links": [
            (1, "0000005", 1),
            (2, "05", 2),
            (3, "05", None),
            (4, None, 4),
            (large_id, "404", 5),
            *(
                (movie_id, f"{movie_id:07d}", movie_id % 3)
                for movie_id in range(10, 40)
            ),
        ],
    }


def _make_lookup_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    date_strings = [
        "2001-02-03",
        "1999-1-9",
        "2023-02-29",
        "",
        "2001",
        "2001-02-03 ",
        "2001-02-03T",
        None,
    ]

    def make_result() -> dict:
        fields = {
            "id": choice([0, 1, 2, 2**40, None]),
            "popularity": choice([None, 3, 0.25]),
            "overview": choice(
                [*_TEXTS, "two\nlines", "A spy, a SPY", "a spy at sea", "sea 9"]
            ),
            "genre_ids": choice([None, [], [3, 1]]),
            "origin_country": choice([[], ["FR", "DE"]]),
            "vote_count": choice([0, 7]),
            "extra": {"title": "nested"},
            **{
                name: choice(_TEXTS)
                for name in ("title", "original_title", "name", "original_name")
            },
            **{
                name: choice(date_strings)
                for name in ("release_date", "first_air_date")
            },
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.8}

    def make_body() -> str | None:
        media_types = rng.sample(
            ["movie", "tv", "person", "tv_episode", "tv_season"], 4
        )
        arrays = [
            None,
            [],
            [{}],
            [make_result()],
            [make_result()],
            [make_result(), make_result()],
        ]
        valid = json.dumps(
            {f"{media_type}_results": choice(arrays) for media_type in media_types}
        )
        malformed = [
            None,
            "",
            "[]",
            "null",
            "<html>",
            valid[:-1],
            valid + "x",
            valid + valid,
            f"[{valid}]",
        ]
        return choice([valid, valid, f" {valid}\n", "{}", choice(malformed)])

    timestamps = [
        datetime(2024, 1, 9, 23, 59, 59) + timedelta(seconds=n) for n in (0, 1, 86_401)
    ]
    statuses = [200] * 6 + [299, 199, 300, 429, None]
    responses = [
        (
            response_id,
            choice(_TITLE_IDS),
            choice(timestamps),
            choice(statuses),
            make_body(),
        )
        for response_id in range(-20, 180)
    ]
    dates = [None, date(2024, 1, 9), date(2024, 1, 10), date(2024, 1, 11)]
    return {
        "lookup_responses": responses + responses[::7],
        "recs": [
            (3 * seq, choice([*_TITLE_IDS, *[None] * 9]), choice([None, 1.5, 4.0]))
            for seq in range(90)
        ],
        "enrich_store": [
            (
                -2 * seq,
                choice(_TITLE_IDS[:50]),
                choice([None, "", "movie", "tv"]),
                choice(dates[:2]),
            )
            + (
                choice([None, None, 2.5]),
                None,
                choice([None, None, "", "A spy", "spy sea", "É é sea"]),
            )
            + (None, choice(dates), choice(dates))
            for seq in range(70)
        ],
    }


def make_landing_files() -> dict[str, str]:
    """Return the contents of the dump files and rating bundles, keyed by path."""
    basics = [
        "header",
        'tt1\tmovie\t"Open\tNA\t0\t2001\t\\N\t90\tDrama',
        "tt1\tmovie\tAgain\t\t\t1e3\t+4\t2147483648\t\\N",
        "",
        "tt2\ttvSeries\t 🎬 \tback\\slash\t1\t-5\t 7\t٣\t",
        "tt3\tshort\ta\tb\t0\t1\t2\t3\tWar",
        "\\N\tmovie\ta\tb\t0\t1\t2\t3\tWar",
        "tt4\tmovie\ttoo few",
        "tt5\tmovie\ta\tb\t0\t1\t2\t3\tWar\ttoo many",
    ]
    bundle = {
        "links.csv": 'header\n1,0042,7\n1,"0043",\n2,,x\n,0044,1\n3,0045\n',
        "ratings.csv": 'header\r\n1,1,4.5,9\r\n1,1,4.5,9\r\n"2",2,.5,\r\n3,,5.,1\n4,9,-1,1\n5,1',
        "movies.csv": 'header\n1,"Sea, The ""Cut""",A|B|\n1,Twin,\n2,"Open,Drama\n,None,A\n',
        "tags.csv": 'header\n1,1,"a,b",5\n1,2,back\\,6\n2,,"",7\n2,1, pad ,"8\n3,1,a,b,9\n',
    }
    return {
        "dumps/a/basics_2024-01-08.tsv": "\r\n".join(basics),
        "dumps/a/basics_2024-01-01.tsv": "header\ntt6\tmovie\ta\tb\t0\t1\t2\t3\tWar\n",
        "dumps/a/votes_2024-01-01.tsv": "header\ntt1\t7\t49\ntt2\t8.5\t60\nx\t1\t1\ntt8\t\\N\t\\N",
        "dumps/a/votes_2024-01-08.tsv": "header\ntt1\t7.0\t50\ntt1\t7.5\t50\ntt2\t8.5\t60\ncut\t",
        "dumps/a/votes_2024-02-30.tsv": "header\ntt1\t1.0\t999\n",
        "dumps/a/checksums.txt": "0  basics_2024-01-01.tsv\r\nno gap\n1   spaced\n2  gone.tsv",
        "dumps/b c+/votes_2024-01-08.tsv": "header\ntt6\tNaN\t70\n\\N\t5\t99\ntt9\t\\N\t\\N\n",
        "dumps/b c+/votes_latest.tsv": "header\ntt1\t2.0\t999\n",
        "dumps/b c+/votes_2023-12-25.tsv": "",
        "dumps/b c+/episodes_2024-01-08.tsv": "header\n"
        + "tt10\ttt01\t1\t1\ntt10\ttt01\t2\t1\ntt11\ttt01\tx\t2\ntt12\ttt01\t2\t2\n" * 2
        + "tt10\ttt404\t\\N\t1\n\\N\ttt02\t1\t1\ntt13\t\\N\t1\t1\n",
        **{
            f"bundles/{batch}/{name}": text
            for batch in "abc"
            for name, text in bundle.items()
        },
        "bundles/a/checksums.txt": make_manifest(bundle) + "0  links.csv\n",
        "bundles/b/checksums.txt": "0  links.csv\n" + make_manifest(bundle),
        "bundles/d/checksums.txt": make_manifest({"links.csv": "", "ratings.csv": "x"}),
        "bundles/d/links.csv": "",
        "bundles/d/movies.csv": "header\n3,Lost (2019),War\n",
    }
