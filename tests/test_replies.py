"""Test detection of malformed JSON response bodies. All bodies are synthetic."""

import json

from pyspark.sql import functions as F

from reelforge.functions.replies import is_json_object
from reelforge.sources.values import create_small_df
from tests.support import assert_rows_equal

BODY = '{"tv_results": [{"id": -1.5e3, "name": "a\\"\\u00e9", "x": [true, null, {}]}], "": {}}'


def parses_as_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_is_json_object_matches_python_parser_on_mutated_bodies(spark):
    bodies = {
        BODY[:position] + inserted + BODY[position + n_deleted :]
        for position in range(len(BODY) + 1)
        for inserted in ("", *"{}[],:\"'\\0x \n")
        for n_deleted in (0, 1, len(BODY))
    }
    bodies |= {
        "null",
        "[{}]",
        "{},{}",
        '{"a":NaN}',
        '{},{"_end_mark":1}] junk',
        '{}],"x":[1',
    }
    bodies_df = create_small_df(
        spark, [(body,) for body in (None, *bodies)], "body string"
    )
    expected = [
        (None, False),
        *((body, parses_as_json_object(body)) for body in bodies),
    ]
    assert_rows_equal(bodies_df.select("body", is_json_object(F.col("body"))), expected)
