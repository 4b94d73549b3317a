import os
import random
import zlib

import numpy as np
import pytest

from station_climate.llm.checksums import masked_crc32c
from station_climate.llm.record_files import (
    DEFAULT_FILE,
    read_records,
    read_token_records,
    summarize_token_records,
    write_token_records,
)
from station_climate.llm.tokens import WordTokenizer, read_vocabulary


@pytest.fixture(scope="module")
def byte_vocabulary(spark):
    return read_vocabulary(spark, name=DEFAULT_FILE)


def plain_ids(vocabulary, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids


def bitwise_crc32c(data):
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = (register >> 1) ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def test_checksums_equal_those_of_single_records():
    assert bitwise_crc32c(bytes(32)) == 0x8A9136AA  # the published value for 32 zero bytes
    draw = random.Random(3)
    records = [draw.randbytes(size) for size in (0, 1, 2, 15, 16, 17, 0, 63, 64, 500, 1001)]
    crcs = [bitwise_crc32c(record) for record in records]
    masked = [((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF for crc in crcs]
    assert masked_crc32c(records).tolist() == masked
    assert masked_crc32c([]).tolist() == []


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_words_give_the_ids_of_whole_texts(spark, name):
    draw = random.Random(5)
    parts = ["a", "B", " ", "  ", "\n", "\t", "é", "'s", "'re", "1", "²", "!?", "<|endoftext|>", "<|", "à ", "É"]
    parts += ["И", "\x1c", "\r\n", " ", "　", "中", " the", "'", "_", "\x0b", "ß", "é", "×", "”,"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(4000)]
    vocabulary = read_vocabulary(spark, name=name)
    encoded = WordTokenizer(vocabulary).encode(texts)
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [one.ids for one in whole]


def test_documents_come_back_in_order(spark, odd_documents, byte_vocabulary, workdir):
    files = write_token_records(odd_documents, f"{workdir}/files", byte_vocabulary, partitions=3)
    rows = odd_documents.select("doc_id", "text").collect()
    want = sorted((row.doc_id is not None, row.doc_id or 0, plain_ids(byte_vocabulary, row.text) + [0]) for row in rows)
    read = read_token_records(files).orderBy("part", "number").collect()
    assert sorted((row.doc_id is not None, row.doc_id or 0, row.ids) for row in read) == want
    assert [row.doc_id for row in read] == sorted((row.doc_id for row in rows), key=lambda doc_id: doc_id or 0)

    start, summary = 0, summarize_token_records(files).orderBy("start").collect()
    for row, record in zip(summary, read, strict=True):
        ids = np.array(record.ids, "<u4").tobytes()
        assert tuple(row) == (record.doc_id, start, len(record.ids), zlib.crc32(ids))
        start += len(record.ids)


def test_a_seed_only_changes_the_order(spark, odd_documents, byte_vocabulary, workdir):
    files = write_token_records(odd_documents, f"{workdir}/files", byte_vocabulary, partitions=1)
    path = files.first()["path"]
    numbers = [n for block, _, _ in read_records(path, 2, seed=4) for n in block.tolist()]
    assert numbers != sorted(numbers) == list(range(odd_documents.count()))
    shuffled, plain = (sorted(map(str, read_token_records(files, seed).collect())) for seed in (4, None))
    assert shuffled == plain


def test_damage_is_found(spark, odd_documents, byte_vocabulary, workdir):
    path = write_token_records(odd_documents, f"{workdir}/files", byte_vocabulary, partitions=1).first()["path"]
    name = path.removeprefix("file://")
    data = bytearray(open(name, "rb").read())
    data[len(data) // 2] ^= 1
    with open(name, "wb") as file:
        file.write(data)
    with pytest.raises(ValueError, match="damaged record"):
        list(read_records(path, 2))


def test_no_documents_give_no_records(no_documents, byte_vocabulary, workdir):
    files = write_token_records(no_documents, f"{workdir}/files", byte_vocabulary, partitions=2)
    assert summarize_token_records(files).count() == 0
    assert os.environ["TOKENIZER_DIR"]
