"""Python literals read by way of JSON, and how they get to Python."""

import ast

import pytest

from visitflow.sources import literal as L
from visitflow.sources.exports import read_export

# made up: literals that JSON would read differently, or not at all
ODD = ["[True, None, 'None', \"it's True\"]", "[true]", "[null]", "['a\"b', \"it's\"]", "[1.0, -0, 1e400]", "[NaN]", "(1, 2)",
       "[1,]", "['a' 'b']", "'''a'''", "[1_0]", "[01]", "['a\tb']", "['a\nb']", "['\\x41\\'']", "[b'a']", "{1: 2}",
       "{'a': 1, 'a': None}", "\"'a'", "'", "['a\0']", "", "[", " [1] "]


@pytest.mark.parametrize("text", ODD)
def test_values_are_those_of_python(text):
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        value = None
    assert repr(L._literal(text)) == repr(value)


def test_plain_hit_lists_are_read_as_json(spark, odd_dir):
    texts = [r.hits for r in read_export(spark, odd_dir).where("hits is not null").select("hits").collect()]
    assert sum(L._as_json(t) is not None for t in texts) > 0.9 * len(texts)


@pytest.mark.parametrize("decode", [L.literal_list_head, L.literal_to_json], ids=["head", "all"])
def test_long_texts_are_not_gathered_in_arrow_batches(spark, odd_dir, decode):
    plan = read_export(spark, odd_dir).select(decode("hits"))._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
