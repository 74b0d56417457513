import random
from collections import Counter

import pytest

from promptframe.llm import spelling


def _near(a, b):
    """Whether one inserted, deleted or replaced character makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def _groups(counts, ratio=5):
    found = {}
    for w, n in counts.items():
        near = [x for x in counts if _near(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= ratio * n else None
        found[w] = form, n, len(near), form and counts[form]
    def root(w):
        return root(found[w][0]) if found[w][0] else w
    return {(w, form, root(w), *rest) for w, (form, *rest) in found.items()}


def test_groups_equal_all_pairs(spark):
    r = random.Random(4)
    words = ["".join(r.choices(letters, k=r.randint(4, 9))) for letters in ("ab", "abc", "abcdefé") for _ in range(60)] + ["aaaa", "aaaaaaaaa", "abababab"]
    for w in r.choices(words, k=150):
        i = r.randrange(len(w))
        words.append(r.choice([w[:i] + w[i + 1:], w[:i] + r.choice("abcz") + w[i + 1:], w[:i] + r.choice("abcz") + w[i:]]))
    rows = [w for w in words for _ in range(r.choice([1, 5, 6, 30, 200, 1100]))]
    counts = Counter(w for w in rows if len(w) >= 4)
    counts = {w: n for w, n in counts.items() if n >= 5}
    found = spelling.spelling_groups(spark.createDataFrame([(w, 1) for w in [*rows, None, ""]], "word string, n int"), least_length=4)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = _groups(counts)
    assert {tuple(x) for x in found.collect()} == expected
    assert any(root != (form or word) for word, form, root, *_ in expected)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße STRAssen short, naïveté-x_abcdef1 ÉCOLES", 0), (2, None, 0), (3, "", 0), (4, "日本 словарь", 0)], "doc_id int, text string, word int")
    assert sorted(r.word for r in spelling.text_words(docs).collect()) == ["abcdef", "naïveté", "strassen", "straße", "Écoles"]


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string")).count() == 0
    assert spelling.spelling_groups(spark.createDataFrame([("lonely",)] * 5, "word string")).collect()[0].root == "lonely"
    with pytest.raises(ValueError):
        spelling.spelling_groups(spark.createDataFrame([], "word string"), least_length=3)
