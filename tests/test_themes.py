"""Common themes of phrases and of complaints in reviews. All phrases and reviews are made up for the tests."""

import datetime as dt
import re
import sys
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import functions as F

from helpers import save_tables
from promptframe.functions.replies import list_items
from promptframe.operators.themes import OTHER, common_themes, file_under, in_requests
from promptframe.plans.complaints import review_complaint_themes

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Sorter:
    """Takes a phrase's last word for its theme, and checks the size of every request."""

    def __init__(self, most=100):
        self.most = most

    def generate(self, prompt, max_tokens=None, temperature=None):
        body = prompt.split("\n\n", 1)[1]
        if prompt.startswith("List the complaints"):
            if "unreadable" in body:
                raise ValueError("no list")
            return "\n".join(f"- {c.strip()}" for c in body.split(",")) if "," in body else "None."
        if prompt.startswith("Name at most"):
            phrases = body.split("\n")
            assert sum(map(len, phrases)) <= self.most
            return "\n".join(f"{n}. {t}" for n, t in enumerate(sorted({p.split(" ")[-1] for p in phrases}), 1))
        themes, phrases = (part.split("\n")[1:] for part in body.split("\n\n"))
        phrases = [p.split(". ", 1)[1] for p in phrases]
        assert sum(map(len, phrases)) <= self.most
        numbers = {t.split(". ", 1)[1]: t.split(".")[0] for t in themes}
        return "\n".join(f"{n}: {numbers.get(p.split(' ')[-1], '999999999999')}" for n, p in enumerate(phrases, 1) if "silent" not in p)


def _phrases(spark, phrases):
    return spark.createDataFrame([(p,) for p in phrases], "phrase string")


def test_items_of_a_list(spark):
    replies = ["- a\n* b b\r\n3. c\n\n 4) d\na", "none", "None.\n", "", None, "12 days late\n-5 degrees", "no list"]
    found = spark.createDataFrame([(r,) for r in replies], "reply string").select(list_items(F.col("reply"))).collect()
    assert [r[0] for r in found] == [["a", "b b", "c", "d"], [], [], [], None, ["12 days late", "-5 degrees"], ["no list"]]


def test_every_phrase_gets_the_theme_that_all_phrases_lead_to(spark):
    words = ["late", "broken", "small", "loud", "dear"]
    phrases = [f"no {i} {words[i % 5]}" for i in range(3000)] + ["silent late", "é" * 250 + " late"]
    df = _phrases(spark, phrases)
    packed = [r.phrases for r in in_requests(df, 100).collect()]
    assert Counter(p for ps in packed for p in ps) == Counter(phrases)
    assert all(len(ps) == 1 or sum(map(len, ps)) <= 100 for ps in packed)
    # Names of two code points, since twenty of them may fill two fifths of a request.
    assert common_themes(df, Sorter(), 9, 100) == sorted([*(w[:2] for w in words), "éé"])
    filed = {r.phrase: r.theme for r in file_under(df, words, Sorter(), 100).collect()}
    assert filed == {p: words[i % 5] if i < 3000 else OTHER for i, p in enumerate(phrases)}
    assert common_themes(df.limit(0), Sorter()) == []
    assert file_under(df.limit(0), words, Sorter()).count() == 0
    assert {r.theme for r in file_under(df, [], Sorter()).collect()} == {OTHER}


def test_complaints_are_counted_under_their_themes(spark, scratch):
    day = dt.datetime(2025, 1, 1)
    texts = [("lamp", "too late, very late, broken"), ("lamp", "too late, too late"), ("lamp", "all fine"), ("lamp", "unreadable"), (None, "so small, broken"),
             (None, "broken, broken"), ("desk", " "), ("desk", None), ("chair", "good")]
    reviews = [(i, title, "b", text, day) for i, (title, text) in enumerate(texts)]
    base = save_tables(spark, scratch, reviews=[*reviews, reviews[0], (0, "old", "b", "old, loud", day - dt.timedelta(days=1))])
    found = {(r["theme"], r["product"]): tuple(r[2:]) for r in review_complaint_themes(spark, base, Sorter(3000), themes=4).collect()}
    assert found == {("late", "lamp"): (2, 3, 4), ("broken", "lamp"): (1, 1, 4), ("small", None): (1, 1, 2), ("broken", None): (2, 2, 2)}


def test_offline_run_keeps_every_complaint(spark, data_root):
    rows = review_complaint_themes(spark, f"{data_root}/odd").collect()
    listed = {}
    for r in spark.sql(f"SELECT review_id, max_by(review, updated_at) AS review FROM parquet.`{data_root}/odd/reviews.parquet` GROUP BY review_id").collect():
        listed[r.review_id] = len({m.lower() for m in re.findall(r"\b(?:not|too) \w+", r.review or "", re.IGNORECASE)})
    assert sum(r.complaints for r in rows) == sum(listed.values()) > 1000
    assert len({r.theme for r in rows}) <= 50
