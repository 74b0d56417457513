import json
import sys

from pyspark import cloudpickle

from promptframe.functions.replies import with_extraction
from promptframe.operators.routing import decide, dispatch

GOOD = '{"gift": true, "delivery_days": 3, "price_value": ["cheap"]}'

# Replies below are made up for the test, including deliberately malformed ones.
EXTRACTION_CASES = [
    (GOOD, (True, 3, ["cheap"], None)),
    ("Sure! Here it is:\n```json\n" + GOOD + "\n```\nThanks.", (True, 3, ["cheap"], None)),
    ('{"gift": "true", "delivery_days": "3", "price_value": "cheap"}', (True, 3, ["cheap"], None)),
    ('{"gift": "FALSE", "delivery_days": "-1", "price_value": []}', (False, -1, [], None)),
    ('{"gift": false, "delivery_days": -1, "price_value": []}', (False, -1, [], None)),
    ('{"gift": True, "delivery_days": 3, "price_value": []}', (None, None, None, "invalid_json")),
    ('{"gift": true}', (None, None, None, "missing_key")),
    ('{"gift": true, "delivery_days": "soon", "price_value": []}', (None, None, None, "bad_type")),
    ('{"gift": true, "delivery_days": 2.7, "price_value": []}', (None, None, None, "bad_type")),
    ('{"gift": true, "delivery_days": null, "price_value": []}', (None, None, None, "bad_type")),
    ('{"gift": "yes", "delivery_days": 1, "price_value": []}', (None, None, None, "bad_type")),
    ('{"gift": true, "delivery_days": 1, "price_value": [1]}', (None, None, None, "bad_type")),
    ('{"gift": true, "delivery_days": 99999999999, "price_value": []}', (None, None, None, "bad_type")),
    ('{"gift": true, "delivery_days": 1, "price_value": [], "extra": 5}', (True, 1, [], None)),
    ('{"gift": true, "delivery_days": 1', (None, None, None, "invalid_json")),
    ('{"gift": true, "delivery_days": 1, "price_value": []} and more prose', (None, None, None, "invalid_json")),
    ("", (None, None, None, "invalid_json")),
    (None, (None, None, None, "invalid_json")),
    ("[1, 2]", (None, None, None, "invalid_json")),
    (GOOD + ' {"x": 1}', (None, None, None, "invalid_json")),
    (GOOD + " see {notes}", (None, None, None, "invalid_json")),
    (GOOD + ", " + GOOD, (None, None, None, "invalid_json")),
    (" \n" + GOOD + "\n ", (True, 3, ["cheap"], None)),
    ('{"gift": true, "delivery_days": "3\\n", "price_value": []}', (None, None, None, "bad_type")),
]


def test_extraction_codes(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(EXTRACTION_CASES)], "i int, reply string")
    got = {r["i"]: r for r in with_extraction(df).collect()}
    for i, (reply, want) in enumerate(EXTRACTION_CASES):
        p = got[i]
        assert (p["gift"], p["delivery_days"], p["price_value"], p["parse_error"]) == want, reply


def test_declared_fields_from_prompt_to_typed_columns(spark):
    from promptframe.plans.extraction import extract_facts

    fields = (("colour", "string", "The main colour."), ("weight", "number", "Weight in kg."), ("parts", "integer", "Number of parts."))
    df = spark.createDataFrame([(1, "red, 2.5 kg, 3 parts"), (2, "none")], "id int, text string")
    rows = {r.id: r for r in extract_facts(df, "text", ColourChat(), fields=fields).collect()}
    assert all(name in rows[1].prompt and meaning in rows[1].prompt for name, _, meaning in fields)
    assert (rows[1].colour, rows[1].weight, rows[1].parts, rows[1].parse_error) == ("red", 2.5, 3, None)
    assert (rows[2].colour, rows[2].parse_error) == (None, "missing_key")


class ColourChat:
    def generate(self, prompt, max_tokens=None, temperature=None):
        return '{"colour": "red", "weight": 2.5, "parts": "3"}' if "red" in prompt else '{"colour": "grey"}'


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _routes(spark):
    return spark.createDataFrame([
        (1, "math", "Math questions", "Solve: {input}"),
        (2, "History", "History questions", "  Past {{C}}: {input}\n"),
    ], "position int, name string, description string, prompt_template string")


def test_router_statuses_and_dispatch(spark):
    fence = '```json\n{{"destination": "{d}", "next_inputs": "rewritten"}}\n```'
    rows = [
        (1, fence.format(d="math"), "q1"),
        (2, fence.format(d="  math \\n\\t"), "q2"),
        (3, fence.format(d="DEFAULT"), "q3"),
        (4, fence.format(d="history"), "q4"),
        (5, "no json here", "q5 {input}"),
        (6, '{"destination": "History"}', "q6"),
        (7, '{"destination": 5, "next_inputs": "x"}', "q7"),
    ]
    df = spark.createDataFrame(rows, "id int, reply string, query string")
    out = {r["id"]: r for r in dispatch(decide(df, _routes(spark)), _routes(spark)).collect()}
    assert (out[1]["route_status"], out[1]["destination"], out[1]["prompt"]) == ("matched", "math", "Solve: rewritten")
    assert out[2]["route_status"] == "matched"
    assert (out[3]["route_status"], out[3]["destination"], out[3]["prompt"]) == ("default", None, "rewritten")
    assert (out[4]["route_status"], out[4]["destination"]) == ("unknown", None)
    assert (out[5]["route_status"], out[5]["next_input"], out[5]["prompt"]) == ("unparsed", "q5 {input}", "q5 {input}")
    assert (out[6]["route_status"], out[6]["next_input"], out[6]["prompt"]) == ("matched", "q6", "  Past {C}: q6\n")
    assert out[7]["route_status"] == "unparsed"


def test_fields_of_any_name(spark):
    from promptframe.functions.replies import with_extraction

    names = ["a.b", "with space", "it's", 'a "quoted" \'name\'', "[0]", "naïve", "back`tick", "$"]
    fields = tuple((name, "int", "") for name in names)
    reply = json.dumps({name: i for i, name in enumerate(names)})
    rows = with_extraction(spark.createDataFrame([(reply,), ("{}",)], "reply string"), "reply", fields).collect()
    assert rows[0].parse_error is None and [rows[0][n] for n in names] == list(range(len(names)))
    assert rows[1].parse_error == "missing_key"
