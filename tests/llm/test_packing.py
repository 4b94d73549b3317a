import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from station_climate.llm.packing import cut_documents, pack_lengths, pack_pieces


def test_pieces_and_sequences(odd_documents, vocabulary):
    """Pieces are the plain encoding cut up, and sequences hold them without gaps."""
    whole = Tokenizer.from_str(vocabulary)
    packed = pack_pieces(cut_documents(odd_documents, vocabulary)).toPandas()
    texts = [(row["doc_id"], row["text"] or "") for row in odd_documents.collect()]
    expected = []
    for doc_id, text in texts:
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = ids[start : start + 2048]
            expected.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    got = [tuple(None if value is None or value != value else int(value) for value in row) for row in packed[columns].astype(object).values]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 2048


def test_no_documents(no_documents, vocabulary):
    assert pack_pieces(cut_documents(no_documents, vocabulary)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_few_bins(seed):
    lengths = np.random.default_rng(seed).integers(1, 60, 500)
    bins = pack_lengths(lengths, 100)
    assert np.bincount(bins, lengths).max() <= 100
    assert bins.max() + 1 <= -(-lengths.sum() // 100) + 1


def test_exchanges_empty_a_bin():
    """Best fit needs four bins here; three are enough."""
    lengths = np.array([5, 5, 4, 4, 3, 3, 3, 3])
    assert pack_lengths(lengths, 10).max() + 1 == 3
