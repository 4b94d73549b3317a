"""Token ids of a ``tokenizers`` vocabulary file, fast on large collections."""

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from station_climate.llm.arrays import places_of_runs

TOKENIZER_FOLDER = "TOKENIZER_DIR"
DEFAULT_FILE = "word_bpe_49k.json"

# Texts of these characters only are cut into words when the vocabulary normalises
# texts; normalising changes none of them except for case and white space.
PLAIN_TEXT = re.compile("[\t\n\r -~¡-¬®-ÿŒœ–—‘-„†-•…€]*")
# White space other than ASCII; texts with it are never cut into words.
UNCUT_TEXT = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
IS_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
# Words of these bytes hold nothing but letters: A to Z and the accented Latin ones.
ONLY_IN_LETTERS = IS_LETTER | np.isin(np.arange(256), [0xC3, 0xC4, 0xC5, *(set(range(0x80, 0xC0)) - {0x97, 0xB7})])
# How byte-level vocabularies write bytes: printable ones as they are, all others as
# the characters from 256 on.  A line feed stays, to stand between words.
SHOWN = np.array([chr(byte).isprintable() and byte != 32 for byte in range(256)])
WRITTEN = np.where(SHOWN, np.arange(256), 255 + np.cumsum(~SHOWN)).astype("<u2")
WRITTEN[10] = 10
#: Distinct words that are encoded together.
WORDS_TOGETHER = 50_000


def read_vocabulary(spark: SparkSession, path: str | None = None, name: str = DEFAULT_FILE) -> str:
    """The text of a vocabulary file: ``path``, or the file ``name`` in the
    folder that ``TOKENIZER_DIR`` names.  Tasks get the text (a few MB), so
    executors need no copy of the file."""
    path = path or os.path.join(os.environ[TOKENIZER_FOLDER], name)
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts exactly as a byte-level BPE vocabulary does, without special tokens.

    No token reaches from a letter to what is not a letter, or from anything into the
    white space behind it.  So the ids of the texts given together are those of their
    words, each with the space before it, and every distinct word is encoded once.
    Texts that normalising may change, that hold other white space than ASCII, or what
    looks like a special token, are encoded whole.  With ``ordinary``, the names of
    special tokens in a text are ordinary text.
    """

    def __init__(self, vocabulary: str, ordinary: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        parts = json.loads(vocabulary)
        self.normalises = parts["normalizer"] is not None
        self.whole = Tokenizer.from_str(vocabulary)
        self.whole.encode_special_tokens = ordinary
        self.letters = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "added_tokens": []}))
        self.letters.pre_tokenizer = WhitespaceSplit()
        tokens = self.letters.get_vocab()
        self.covered = np.zeros(max(tokens.values()) + 1, np.int64)  # bytes of text per token
        suffix = parts["model"].get("end_of_word_suffix") or ""
        self.covered[list(tokens.values())] = [len(token.removesuffix(suffix)) for token in tokens]

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.whole.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [np.array(one.ids, "<u4") for one in found]

    def _encode_letters(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of letters, and how many each has."""
        ids, counts = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for k in range(0, len(starts), WORDS_TOGETHER):
            sizes = lengths[k : k + WORDS_TOGETHER]
            ends = np.cumsum(sizes)
            text = WRITTEN[np.insert(data[places_of_runs(starts[k : k + WORDS_TOGETHER], sizes)], ends[:-1], 10)]
            text = text.tobytes().decode("utf-16-le").replace("\n", " ")
            own = self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids
            ids.append(np.array(own, "<u4"))
            counts.append(np.diff(np.searchsorted(np.cumsum(self.covered[ids[-1]]), ends, side="right"), prepend=0))
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, where those of each word start, and how many they are."""
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int32)[: len(words) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)
        starts, lengths = ends[:-1], np.diff(ends)
        spaced = data[starts] == 32
        others = np.add.reduceat(~ONLY_IN_LETTERS[data], starts, dtype=np.int64) - spaced
        plain = (others == 0) & (lengths > spaced)
        skipped = spaced[plain] & self.normalises
        ids, counts = self._encode_letters(data, starts[plain] + skipped, lengths[plain] - skipped)
        rest = self._encode_whole([word.decode() for word in words.filter(pa.array(~plain)).to_pylist()])
        sizes = np.zeros(len(words), np.int64)
        sizes[plain], sizes[~plain] = counts, [len(own) for own in rest]
        first = np.zeros(len(words), np.int64)
        first[plain] = np.cumsum(counts) - counts
        first[~plain] = len(ids) + np.cumsum(sizes[~plain]) - sizes[~plain]
        return np.concatenate([ids, *rest]), first, sizes

    def _encode_words(self, texts: list[str]) -> list[np.ndarray]:
        raw = [(" " + text.lower() if self.normalises else text).encode() for text in texts]
        rows = np.cumsum([0, *map(len, raw)])
        if not rows[-1]:
            return [np.zeros(0, "<u4")] * len(texts)
        data = np.frombuffer(b"".join(raw), np.uint8)
        space, letter = IS_SPACE[data], IS_LETTER[data]
        first = np.ones(len(data), bool)
        first[1:] = (space[1:] & ~space[:-1]) | (letter[:-1] & ~letter[1:] & (data[1:] < 128))
        first[rows[:-1][rows[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        words = words.dictionary_encode()
        ids, places, sizes = self._encode_distinct(words.dictionary)
        number = words.indices.to_numpy()
        lengths = sizes[number]
        ids = ids[places_of_runs(places[number], lengths)]
        edges = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, rows)]
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if self.normalises:
            cut = [PLAIN_TEXT.fullmatch(text) is not None and "<|" not in text for text in texts]
        else:
            cut = ["<|" not in text and (text.isascii() or UNCUT_TEXT.search(text) is None) for text in texts]
        words = iter(self._encode_words([text for text, ok in zip(texts, cut) if ok]))
        others = iter(self._encode_whole([text for text, ok in zip(texts, cut) if not ok]))
        return [next(words if ok else others).tobytes() for ok in cut]


@functools.lru_cache(maxsize=1)
def tokenizer(vocabulary: str, ordinary: bool = False) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(vocabulary, ordinary)
