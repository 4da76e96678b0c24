"""Test merged title records, recovered links and pruned bundles against hand-computed rows."""

import gzip
from reelforge.plans.records import merge_title_dumps, recover_movie_links
from tests.samples import make_landed_rows
from tests.support import assert_rows_equal, run_sql, write_files, write_tables


def test_merges_dumps_with_published_file_names(spark, tmp_path):
    dumps = {
        "title.basics": ["t1|short|A|B|0|1999|\\N|5|War", "t2" + "|\\N" * 8],
        "title.ratings": ["t1|7.5|3", "t9|1|1"],
        "title.crew": ["t1|n2,,n1,n2|\\N"],
        "title.principals": [
            "t1|10|n1|actor|\\N|\\N",
            "t1|9|n1|self|x|y",
            "t9|1|n1|actor|\\N|\\N",
        ],
        "title.akas": ["t1|2|\\N|\\N|\\N|\\N|\\N|0", "t1|1|Aa|DE|de|\\N|\\N|1"],
        "name.basics": ["n1|Kim|\\N|\\N|\\N|\\N"],
    }
    tsv_by_name = {
        name: "\n".join(["header", *lines]).replace("|", "\t")
        for name, lines in dumps.items()
    }
    files = {
        f"{name}.tsv.gz": gzip.compress(text.encode())
        for name, text in tsv_by_name.items()
    }
    full_record, empty_record = sorted(
        merge_title_dumps(spark, write_files(tmp_path, files)).collect()
    )
    assert full_record[:11] == (
        "t1",
        "short",
        "A",
        "B",
        0,
        1999,
        None,
        5,
        "War",
        7.5,
        3,
    )
    assert (full_record.directors, full_record.writers) == (
        [("n2", None), ("n1", "Kim"), ("n2", None)],
        [],
    )
    assert full_record.credits == [
        (9, "n1", "Kim", "self", "x", "y"),
        (10, "n1", "Kim", "actor", None, None),
    ]
    assert full_record.aliases == [(1, "Aa", "DE", "de"), (2, None, None, None)]
    assert empty_record == ("t2", *[None] * 10, [], [], [], [])


def test_merge_preserves_credit_and_alias_counts_for_known_titles(spark, data_dir):
    sql = """SELECT (SELECT count(*) FROM title_basics),
        (SELECT count(*) FROM title_principals JOIN title_basics USING (tconst)),
        (SELECT count(*) FROM title_akas JOIN title_basics ON tconst = title_id)"""
    size_exprs = [f"zeroifnull(sum(size({name})))" for name in ("credits", "aliases")]
    counts_df = merge_title_dumps(spark, data_dir).selectExpr("count(*)", *size_exprs)
    assert_rows_equal(counts_df, run_sql(sql, data_dir).fetchall())


def test_recovers_link_only_for_unique_match(spark, tmp_path):
    names = [
        "Sea (1999)",
        " ÉTÉ  (1999)",
        "Twin (2000)",
        "Sea (2000)",
        "Sea(1999)",
        " (1999)",
    ]
    files = {
        "b/movies.csv": "header\n"
        + "".join(f"{n},{name},\n" for n, name in enumerate(names)) * 2,
        "b/links.csv": "header\n0,01,\n1,,7\n",
    }
    folder = write_tables(
        tmp_path,
        landed_files=make_landed_rows(files),
        title_basics=[
            ("t1", "movie", "Sea", "", 0, 1999),
            ("t2", "movie", "Twin", "Twin", 0, 2000),
            ("t3", "movie", None, "twin", 0, 2000),
            ("t4", "short", "Sea", None, 0, 2000),
        ],
        title_akas=[("t1", 1, "été"), ("t1", 2, "Été ")],
    )
    links_df = recover_movie_links(spark, folder).select(
        "movie_id", "n_matches", "tconst"
    )
    assert_rows_equal(
        links_df, [(1, 1, "t1"), (2, 2, None), (3, 0, None), (4, 0, None), (5, 0, None)]
    )
