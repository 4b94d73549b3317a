import itertools
import random
import re
from collections import Counter

import pytest

from station_climate.llm.spelling_variants import count_words, near_words, spelling_variants


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[same + 1 :] == b[same + 1 :]
    return len(b) == len(a) + 1 and a[same:] == b[same + 1 :]


@pytest.fixture(scope="module")
def words():
    """Made-up words of few letters, so that many are one edit apart, and of many that
    share their first or last half."""
    draw = random.Random(11)
    short = {"".join(draw.choices("abé", k=draw.randrange(1, 8))) for _ in range(300)}
    shared = {"station" + "".join(draw.choices("xyz", k=draw.randrange(3, 6))) for _ in range(120)}
    ends = {"".join(draw.choices("xyz", k=3)) + "weather" for _ in range(27)}
    return {word: draw.choice([1, 2, 5, 5, 10, 25, 125, 700]) for word in sorted(short | shared | ends)}


@pytest.mark.parametrize("shared_by", [500, 3])
def test_near_words_equal_comparing_all(spark, words, shared_by):
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    got = near_words(rows, shared_by).collect()
    want = {(a, b, words[b]) for a, b in itertools.permutations(words, 2) if one_edit_apart(a, b)}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_forms_and_roots(spark, words):
    near = {a: [b for b in words if one_edit_apart(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None
    want = set()
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        want.add((word, form[word], root, words[word], len(near[word]), words.get(form[word])))
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    assert set(map(tuple, spelling_variants(rows).collect())) == want
    assert any(form[form[word]] for word in words if form[word])


def test_words_are_counted_in_whole_texts(spark, odd_documents):
    made = ["Élan élan ÉLANÉLAN Straße×÷ÿ no-go abcdef ABCDEF abcdefИ", "abc", "def", "ünïcödé" * 3]
    texts = odd_documents.select("text").union(spark.createDataFrame([(text,) for text in made], "text string"))
    want = Counter()
    for row in texts.collect():
        runs = re.findall("[A-Za-zÀ-ÿ]+", row.text or "")
        want.update(run.encode().lower().decode() for run in runs)
    want = {word: n for word, n in want.items() if len(word) >= 3}
    got = count_words(texts, 3).collect()
    assert {row.word: row.n for row in got} == want and len(got) == len(want)


def test_no_words_have_no_variants(spark, no_documents):
    assert spelling_variants(count_words(no_documents)).isEmpty()
    one = spark.createDataFrame([("alone", 7), (None, 3)], "word string, n long")
    assert [tuple(row) for row in spelling_variants(one).collect()] == [("alone", None, "alone", 7, 0, None)]
