import random

import numpy as np
import pyarrow as pa

from station_climate.llm.arrays import mix
from station_climate.llm.decontamination import benchmark_overlaps, greedy_tiles, remove_contaminated
from station_climate.llm.line_dedup import _strip_texts, line_chunks, remove_repeated_passages

# Made-up sentences, each of other words than the rest.
SENTENCES = [" ".join(f"s{k}word{n}" for n in range(12)) for k in range(20)]


def test_finds_reordered_items_only(spark):
    benchmark = spark.createDataFrame([(1, ". ".join(SENTENCES[:4])), (2, "two words"), (3, None), (4, "")], "item_id long, text string")
    documents = spark.createDataFrame(
        [
            (1, "Before " + ", ".join(SENTENCES[:4]).upper() + " after"),
            (2, " ".join([SENTENCES[2], "between", SENTENCES[0], SENTENCES[3], SENTENCES[1]])),
            (3, SENTENCES[0] + " " + SENTENCES[9]),
            (4, "these are Two words"),
            (5, None),
        ],
        "doc_id long, text string",
    )
    found = {tuple(row) for row in benchmark_overlaps(documents, benchmark).collect()}
    assert found == {(1, 1, 48, 48), (2, 1, 48, 48), (4, 2, 2, 2)}
    assert {row["doc_id"] for row in remove_contaminated(documents, benchmark).collect()} == {3, 5}


def test_contamination_of_odd_rows(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(9, "nobody slept by dawn it had reached the old mill")], "item_id long, text string")
    assert remove_contaminated(odd_documents, benchmark).columns == odd_documents.columns
    assert {row["doc_id"] for row in benchmark_overlaps(odd_documents, benchmark).collect()} == {1, 2}
    assert benchmark_overlaps(no_documents, benchmark).count() == 0
    assert benchmark_overlaps(odd_documents, benchmark.limit(0)).count() == 0


def plain_tiles(one, other, length):
    """Greedy tiling by comparing all places."""
    one, other, covered = list(one), list(other), 0
    while True:
        best = (0, 0, 0)
        for x in range(len(one)):
            for y in range(len(other)):
                size = 0
                while x + size < len(one) and y + size < len(other) and one[x + size] == other[y + size]:
                    size += 1
                if size > best[0]:
                    best = (size, x, y)
        size, x, y = best
        if size < length:
            return covered
        one[x : x + size], other[y : y + size] = [-1] * size, [-2] * size
        covered += size


def test_tiles_match_comparing_all_places():
    rng = random.Random(3)
    for _ in range(150):
        words = rng.choice([2, 5, 30])
        one, other = ([rng.randrange(10, 10 + words) for _ in range(rng.randint(0, 40))] for _ in range(2))
        one[5:5] = other[3:20]
        got = greedy_tiles(mix(np.array(one, np.uint64)), mix(np.array(other, np.uint64)), 3)
        assert got == plain_tiles(one, other, 3)


def test_contamination_of_a_very_repetitive_text(spark):
    """Made-up: one word 300,000 times, against 200 times the same word."""
    documents = spark.createDataFrame([(1, "la " * 300_000), (2, "la " * 150), (3, "la " * 60)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "la " * 200)], "item_id long, text string")
    assert {tuple(row) for row in benchmark_overlaps(documents, benchmark).collect()} == {(1, 7, 200, 200), (2, 7, 150, 200)}


def test_later_copies_of_a_passage_go(spark):
    passage = "\n".join(SENTENCES[:6])
    rows = [(k, f"{SENTENCES[8 + k]} {SENTENCES[9 + k]} own {k}\n{passage}\nThe end of {k}.") for k in range(4)]
    out = {row["doc_id"]: row for row in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0]["text"] == rows[0][1]
    for k in range(1, 4):
        assert not any(sentence in out[k]["text"] for sentence in SENTENCES[1:5])
        assert f"own {k}" in out[k]["text"] and f"The end of {k}." in out[k]["text"]


def test_passages_within_lines_go(spark):
    passage = ". ".join(SENTENCES[:5])
    own = [" ".join(f"own{k}word{n}" for n in range(40)) for k in range(6)]
    rows = [(k, f"{own[k]} {passage} {own[k + 3]}") for k in range(3)]
    out = {row["doc_id"]: row for row in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0]["text"] == rows[0][1]
    for k in (1, 2):
        assert out[k]["text"].startswith(own[k]) and out[k]["text"].endswith(own[k + 3])
        assert out[k]["removed_words"] >= 35
        assert len(out[k]["text"].split()) + out[k]["removed_words"] == 140


def test_chunks_join_to_the_text_wherever_it_starts():
    text = "\n".join(" ".join(sentence.split()[:5]) for sentence in SENTENCES)
    texts = pa.array([" \n" + text + "\n ", None, "one more line\nand another " + text, "", " \t", text])
    cut = [[chunk for _, _, chunk in chunks] for chunks in line_chunks(texts)]
    assert [b"".join(chunks).decode() for chunks in cut] == [texts[0].as_py(), "", texts[2].as_py(), "", "", text]
    stripped = [[chunk.strip() for chunk in chunks] for chunks in cut]
    assert stripped[0] == stripped[5]
    assert len(set(stripped[0]) & set(stripped[2])) >= len(stripped[0]) - 2
    assert [sum(words for _, words, _ in chunks) for chunks in line_chunks(texts)] == [100, 0, 105, 0, 0, 100]


def test_dedup_of_odd_rows(odd_documents, no_documents):
    out = remove_repeated_passages(odd_documents)
    assert out.columns == [*odd_documents.columns, "removed_words"]
    before = sorted((row["doc_id"] or -1, row["text"] or "") for row in odd_documents.collect())
    assert len(before) == out.count()
    assert ("A text without an id, which is kept.",) in {(row["text"],) for row in out.collect()}
    assert remove_repeated_passages(no_documents).count() == 0


def test_texts_are_stripped_within_arrow_columns():
    whole = " ".join(SENTENCES)
    chunks = [number for number, _, _ in next(line_chunks(pa.array([whole])))]
    texts, numbers = pa.array([whole, "left alone", None, whole]), pa.list_(pa.int64())
    out = _strip_texts(texts, pa.array([chunks, None, None, []], numbers), pa.array([[], None, None, chunks], numbers))
    assert out.field("text").to_pylist() == ["", "left alone", None, whole]
    assert out.field("removed_words").to_pylist() == [240, 0, 0, 0]
