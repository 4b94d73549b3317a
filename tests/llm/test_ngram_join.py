import random
import re

from station_climate.llm.components import connected_components
from station_climate.llm.ngram_join import jaccard_classes


def brute_force(rows):
    """The classes by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t\n\x0b\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets.append(set(runs))
    group = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one & other and 100 * len(one & other) >= 75 * len(one | other):
                group = [group[a] if g == group[b] else g for g in group]
    ids = {}
    for g, (doc_id, _) in zip(group, rows):
        ids[g] = min((value for value in (ids.get(g), doc_id) if value is not None), default=None)
    return sorted(((d, len(s), ids[g]) for (d, _), s, g in zip(rows, sets, group)), key=repr)


def test_matches_comparing_all_pairs(spark):
    """Copies with a few changed words, chains of them, and one passage in many texts."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    common = [rng.choice(words) for _ in range(30)]
    rows = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.randint(40, 120))] + common
        for _ in range(rng.randint(1, 8)):
            rows.append((len(rows), " ".join(text)))
            for _ in range(rng.randint(0, 3)):
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(words)
    got = jaccard_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows)


def test_filled_in_templates_match_comparing_all_pairs(spark):
    """Made-up forms of two templates, with own words of different amounts."""
    rng = random.Random(8)
    templates = [[f"t{k}word{n}" for n in range(100)] for k in range(2)]
    rows = []
    for k in range(150):
        text = list(templates[k % 2])
        own = rng.choice([2, 6, 12, 16, 20])
        start = rng.choice([0, 40, 100 - own])
        text[start : start + own] = [f"own{k}word{n}" for n in range(own)]
        rows.append((k, " ".join(text + [f"more{k % 9}"] * rng.choice([0, 0, 15]))))
    got = jaccard_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows)


def test_odd_rows(odd_documents, no_documents):
    rows = [(row["doc_id"], row["text"]) for row in odd_documents.collect()]
    assert sorted(map(tuple, jaccard_classes(odd_documents).collect()), key=repr) == brute_force(rows)
    assert jaccard_classes(no_documents).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert got == {k: 0 for k in range(61)} | {100: 100, 101: 100}
