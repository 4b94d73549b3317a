import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from station_climate.llm import fingerprints, language, quality, toxicity
from station_climate.llm.surrogates import distinct_surrogates, replace_personal_data
from station_climate.llm.token_files import count_document_tokens


def test_quality_agrees_with_labels_it_never_saw(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = quality.scored_documents(spark, folder).select("doc_id", "accepted")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = scores.join(labels, "doc_id").collect()
    good, bad = ([row["accepted"] for row in rows if row["quality"] == label] for label in (1, 0))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.2


def test_quality_does_not_depend_on_row_order(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    plain = quality.score_quality(documents).orderBy("doc_id").collect()
    again = quality.score_quality(documents.repartition(7, "text")).orderBy("doc_id").collect()
    assert np.allclose([row["quality"] for row in plain], [row["quality"] for row in again], atol=1e-4)


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = language.identify_languages(spark, folder).where("held_out")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_toxicity_sees_through_disguise(spark):
    """Made-up insults, in plain and in disguised spelling."""
    texts = [(k, f"you are a vilegrub number {'x' * (k % 7)}{k}" if k % 4 == 0 else f"a fine day for walk {k}") for k in range(200)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.learn(documents, labels)
    probes = ["Vilegrub!", "v1l3grub", "vіlеgrub", "a fine walk", "", None]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(probes)], "k int, text string")
    score = [row[1] >= 0.5 for row in sorted(rows.select("k", toxicity.toxicity(F.col("text"), model)).collect())]
    assert score == [True, True, True, False, False, False]


def test_toxicity_learns_a_rare_insult_among_many_frequent_words(spark):
    """A made-up insult in fewer toxic texts than over 20,000 harmless word beginnings."""
    letters = np.random.default_rng(5).choice(list("bcdfghjkmn"), (4000, 10))
    harmless = " ".join(map("".join, letters))
    texts = [(k, f"{harmless} {'vilegrub' if k < 15 else 'walk'} {'x' * k}") for k in range(80)]
    labels = spark.createDataFrame([(k, int(k < 40)) for k in range(80)], "doc_id long, toxic int")
    entries = toxicity.learn(spark.createDataFrame(texts, "doc_id long, text string"), labels)[0]
    assert [entry for entry, _ in entries] == [toxicity.fold("vile").strip()]


def test_short_insults_count_as_whole_words(spark):
    """Made-up insults of two and three letters."""
    texts = [(k, f"you {('gry', 'zq')[k % 8 == 0]}, number {'x' * k}" if k % 4 == 0 else f"you walk, number {'x' * k}") for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    entries = toxicity.learn(spark.createDataFrame(texts, "doc_id long, text string"), labels)[0]
    assert [entry for entry, _ in entries] == ["gry ", "zq "]
    assert all(toxicity.lexicon_density(text, entries) > 0 for text in ("gry", "you zq!", "“Gry”", "a gry… b"))
    assert all(toxicity.lexicon_density(text, entries) == 0 for text in ("gryphon", "angry", "zqa", ""))


def test_exception_phrases_spare_a_word():
    lexicon = ((toxicity.fold("trash").strip(), 3.0),)
    assert toxicity.lexicon_density("what trash", lexicon) > 0
    assert toxicity.lexicon_density("in the trash can", lexicon) == 0


def test_fingerprints_of_edited_texts():
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(3000)]
    one, other = " ".join(words[:1000]), " ".join(words[1500:2500])
    a, b, half, again, empty, none, short = fingerprints.digest(
        pa.array([one, other, one[: len(one) // 2] + other[: len(one) // 2], one, "", None, "ab"], pa.string())
    )
    assert a == again and empty == none == b"" and short
    assert fingerprints.overlap(a, half) > 0.3 > 0.1 > fingerprints.overlap(a, b)
    assert fingerprints.overlap(a, empty) == 0 and fingerprints.overlap(empty, none) == 1


def test_fingerprints_weigh_every_window():
    """Made-up texts; the entropy of each window is compared with one counted afresh."""
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("abcdefgh "), size)) for size in (1000, 0, 31, 32, 390, 2500)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    windows = [np.bincount(data[k : k + fingerprints.WINDOW]) for k in range(len(data) - fingerprints.WINDOW + 1)]
    shares = [count[count > 0] / fingerprints.WINDOW for count in windows]
    assert np.allclose(fingerprints._entropies(data), [-(share * np.log2(share)).sum() for share in shares], atol=1e-5)
    # A text's most unusual window is always kept, wherever it stands.
    odd = "z" * fingerprints.WINDOW
    mark = fingerprints._hashes(np.frombuffer(odd.encode(), np.uint8))[0]
    for place in range(500, 560):
        text = np.frombuffer((texts[0][:place] + odd + texts[0][place:]).encode(), np.uint8)
        assert mark in fingerprints._features(text, np.array([0, len(text)]))[0]
    assert fingerprints.digest(pa.array(texts)) == [fingerprints.digest(pa.array([text]))[0] for text in texts]


def test_fingerprints_of_short_edited_texts():
    """Made-up texts of 80 to 190 bytes whose second half is replaced."""
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("abcdefghij   "), size)) for size in rng.integers(80, 190, 200)]
    edited = [one[: len(one) // 2 + 10] + other[:60] for one, other in zip(texts, texts[1:] + texts[:1])]
    marks, others = (fingerprints.digest(pa.array(some, pa.string())) for some in (texts, edited))
    assert min(map(fingerprints.overlap, marks, others)) > 0
    assert np.mean([fingerprints.overlap(a, b) for a, b in zip(marks, marks[1:])]) < 0.05


def test_models_on_odd_rows(spark, odd_documents, no_documents):
    scored = quality.score_quality(odd_documents)
    assert {row["quality"] for row in scored.where("text is null or doc_id in (4, 5)").collect()} == {0.0}
    assert quality.score_quality(no_documents).count() == 0
    model = language.train(odd_documents)
    best = odd_documents.select("doc_id", language.predict(F.col("text"), *model).alias("best"))
    assert {row["best"]["lang_pred"] for row in best.where("doc_id in (3, 4, 5)").collect()} == {"und"}
    nothing = odd_documents.select(language.predict(F.col("text"), *language.train(no_documents)).alias("best"))
    assert {row["best"]["lang_pred"] for row in nothing.collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn(odd_documents, labels)[0] == ()
    marks = odd_documents.select(fingerprints.fingerprint(F.col("text")).alias("mark"))
    assert marks.select(fingerprints.likeness(F.col("mark"), F.col("mark"))).distinct().collect() == [(1.0,)]


def test_surrogates_keep_identity_and_notation(spark, odd_documents, no_documents):
    """All values are made up for this test."""
    rows = [
        (1, "Call +1 (338) 555-7198 or +1 338 555 7198, not +1 338 555 7199."),
        (2, "Mrs. Smith wrote to Mr Doe from a.b@x.org; A.B@x.org is hers. госпожа Иванова"),
        (3, "card 4524 1322 6465 2876, password=da3fe1beadc3, 12.13.14.15. Version 2.0."),
    ]
    out = {row["doc_id"]: row["text"] for row in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    numbers = ["".join(filter(str.isdigit, part)) for part in out[1].replace("Call", "").replace("not", "or").replace(",", "").split("or")]
    assert numbers[0] == numbers[1] != numbers[2] and out[1].startswith("Call +1 (")
    assert "Smith" not in out[2] and "Mrs. " in out[2] and out[2].count("@example.org") == 2 and "Иванова" not in out[2]
    digits = [int(digit) for digit in out[3][5:24].replace(" ", "")]
    assert sum(digit if k % 2 else digit * 2 - 9 * (digit > 4) for k, digit in enumerate(digits)) % 10 == 0
    assert "Version 2.0." in out[3] and "da3fe1beadc3" not in out[3] and "12.13.14.15" not in out[3]
    assert replace_personal_data(odd_documents, "k").count() == odd_documents.count()
    assert replace_personal_data(no_documents, "k").count() == 0


def test_surrogates_keep_people_together(spark):
    """All names are made up for this test."""
    rows = [
        (1, "Smith wrote. Mr John Smith came with Mrs Ann Smith. Smith's hat, SMITH and John left; a smith and Smithson stayed."),
        (2, "Mr Smith met Mr James Smith."),
        (3, "Smith and John are not named with a title here, but Mr Doe is."),
    ]
    out = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    text, count = ({row["doc_id"]: row[name] for row in out} for name in ("text", "replaced"))
    surname = text[1].split()[0]
    john, ann = text[1].split()[3], text[1].split()[8]
    assert text[1] == (
        f"{surname} wrote. Mr {john} {surname} came with Mrs {ann} {surname}. "
        f"{surname}'s hat, {surname.upper()} and {john} left; a smith and Smithson stayed."
    )
    james = text[2].split()[4]
    assert text[2] == f"Mr {surname} met Mr {james} {surname}."
    assert len({surname, john, ann, james, "Smith", "John", "Ann", "James"}) == 8
    assert text[3].startswith("Smith and John are") and "Doe" not in text[3]
    assert count == {1: 6, 2: 2, 3: 1}


def test_surrogates_for_national_phone_numbers(spark):
    """All numbers are made up for this test."""
    phones = [
        "(212) 555-0123", "212-555-0123", "212.555.0123", "212 555 0123", "1-212-555-0123", "+1 212 555 0123", "020 7946 0958",
        "(020) 7946 0958", "+44 (0)20 7946 0958", "+44 20 7946 0958", "07700 900123", "030/1234567", "01 23 45 67 89", "02 5550 1234",
    ]
    others = [
        "2024-01-02", "01-02-2003", "01.02.2003 12:30", "01-02-03 12:30", "12/31/1999", "12 (1998) 123-145", "1998-2003", "(12) 1998-2003",
        "1,234,567.89", "1 234 567", "1234567890", "0.123 456 789", "3.14159", "10:30-12:45", "100 200 300", "Version 2.0.1", "0-306-40615-2",
    ]
    rows = [(k, f"Call {text}, 24 hours.") for k, text in enumerate(phones + others)]
    out = dict(replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").select("doc_id", "text").collect())
    assert [text for k, text in rows[len(phones) :] if out[k] != text] == []
    assert [text for k, text in rows[: len(phones)] if text.split(",")[0][-4:] in out[k]] == []
    digits = ["".join(filter(str.isdigit, out[k].removesuffix(", 24 hours."))) for k in range(len(phones))]
    assert len({number[-10:] for number in digits[:6]}) == 1 and len({number[-9:] for number in digits[6:10]}) == 1


def test_token_counts_across_blocks(spark, workdir):
    rng = np.random.default_rng(3)
    files, expected = [], set()
    for number, end in enumerate((True, False, True)):
        ids = rng.choice([7, 8, 9, 0], 500, p=[0.4, 0.3, 0.28, 0.02]).astype("<u2")
        ids[100:200] = 7
        ids[-1] = 0 if end else 7
        path = os.path.join(workdir, f"{number}.tokens")
        ids.tofile(path)
        files.append((path, ids.nbytes))
        parts = "".join(map(str, ids.tolist())).split("0")
        expected |= {(path, k, len(part)) for k, part in enumerate(parts) if k < len(parts) - 1 or part}
    table = spark.createDataFrame([*files, files[0], (os.path.join(workdir, "empty"), 0)], "path string, bytes long")
    for block in (1, 16, 1000):
        assert {tuple(row) for row in count_document_tokens(table, 0, block=block).collect()} == expected


def test_surrogates_exist_when_all_values_occur(spark):
    # Made-up values: every number of two digits, and first names that are all taken.
    values = [("phone", f"{k:02}") for k in range(100)] + [("address", "10.1.2.3"), ("man", "adam"), ("surname", "иванов")]
    made = distinct_surrogates(spark.createDataFrame(values, "kind string, core string"), "test key").collect()
    assert {(row.kind, row.core) for row in made} == set(values)
    assert len({(row.kind, row.surrogate) for row in made}) == len(values)
    assert not {(row.kind, row.surrogate) for row in made} & set(values)


def test_a_longer_surrogate_is_written_whole(spark):
    texts = [(k, f"Call +1 {k:04} now") for k in range(0, 10_000, 7)]
    out = replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "test key").collect()
    assert len({row.text for row in out}) == len(texts) and {row.replaced for row in out} == {1}
