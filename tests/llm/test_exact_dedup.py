import hashlib
import re

from promptframe.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, row string, id int, sha string, word int"
ROWS = [
    (5, "a  b", "x", 1, "s", 1), (3, "a\tb", "y", 2, "s", 2), (9, "a b ", "z", 3, "s", 3), (None, "a b", "n", 4, "s", 4),
    (1, None, "x", 5, "s", 5), (2, "", "x", 6, "s", 6), (7, "only", "x", 7, "s", 7), (8, "same", "x", 8, "s", 8),
    (8, "same", "x", 8, "s", 8), (4, "a\u00a0b", "x", 9, "s", 9), (11, "long " * 50_000, "x", 10, "s", 10),
]


def _groups(rows):
    groups = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or ""), []).append(r)
    return groups


def test_groups_match_plain_grouping(spark):
    found = exact_dedup.copy_groups(spark.createDataFrame(ROWS * 3, SCHEMA)).collect()
    expected = []
    for text, rows in _groups(ROWS * 3).items():
        keep = min((r[0] for r in rows if r[0] is not None), default=None)
        expected += [(r[0], keep, len(rows), hashlib.sha256(text.encode()).hexdigest()) for r in rows]
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key) == sorted(expected, key=key)
    kept = [r.text_sha256 for r in found if r.kept]
    assert len(kept) == len(set(kept)) == len(_groups(ROWS))
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_copies_keeps_one_whole_row_per_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 7, 8, 9, 11]


def test_small_filter_only_costs_shuffling(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_WORDS", 1)
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(400)], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == list(range(0, 400, 2))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.copy_groups(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0
