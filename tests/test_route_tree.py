"""Routes reached through a tree of lists."""

import json
import sys

from pyspark import cloudpickle

from promptframe.functions.templates import template
from promptframe.operators.route_tree import descend, route_lists
from promptframe.plans import products

# Backends defined here travel to the workers by value, not by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Guide:
    """Picks the entry that leads to the route named by the input; other inputs are given back as the reply."""

    def generate(self, prompt, max_tokens=None, temperature=None):
        wanted, entries = prompt.split("|", 1)
        if not wanted.startswith("name "):
            if wanted == "fails":
                raise RuntimeError("refused")
            return wanted
        names = [line.rsplit(": ", 1)[0] for line in entries.split("\n")]
        assert len(names) <= 5
        for name in names:
            first, _, last = name.partition(" ... ")
            if first <= wanted <= (last or first):
                return "```json\n" + json.dumps({"destination": f" {name}\n"}) + "\n```"
        return '{"destination": "none of these"}'


def _descend(spark, names, inputs):
    lists = route_lists(spark.createDataFrame([(n,) for n in names], "name string").repartition(7), "name", 5)
    rows = spark.createDataFrame(list(enumerate(inputs)), "id int, said string")
    return {r.id: (r.route, r.route_status, r.calls) for r in descend(rows, lists, template("{input}|{destinations}"), Guide(), "id", "said", 5).collect()}


def test_every_route_can_be_reached(spark):
    names = [f"name {i * 7919 % 1000} é{i}" for i in range(131)]
    odd = ["name 0000", '{"destination": "DEFAULT"}', '{"destination": "name"}', "no json", "fails", None]
    found = _descend(spark, names * 2, names + odd)
    assert [found[i] for i in range(131)] == [(n, "matched", 4) for n in names]
    rest = [found.get(131 + i) for i in range(6)]
    assert [r and r[1] for r in rest] == ["unknown", "default", "unknown", "unparsed", "unparsed", None]
    assert all(r is None or r[0] is None and r[2] <= 4 for r in rest)
    assert _descend(spark, names[:5], names[:6])[2] == (names[2], "matched", 1)


def test_desks_of_all_products(spark, data_root, scratch):
    rows = products.product_desk_routing(spark, f"{data_root}/odd").collect()
    assert {r.route_status for r in rows} >= {"matched"} and max(r.calls for r in rows) <= 8
    assert all((r.desk is not None) == (r.route_status == "matched") for r in rows)
    reviews = spark.read.parquet(f"{data_root}/odd/reviews.parquet")
    reviews.limit(0).write.parquet(f"{scratch}/reviews.parquet")
    spark.read.parquet(f"{data_root}/odd/questions.parquet").write.parquet(f"{scratch}/questions.parquet")
    assert {(r.desk, r.route_status, r.calls) for r in products.product_desk_routing(spark, scratch).collect()} == {(None, "default", 0)}
