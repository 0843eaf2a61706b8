"""Token ids of whole texts, for the operators that count, store or pack tokens.

Encoding is by far the most expensive step of these operators, and running text
repeats its words. A byte-pair encoder never merges across the start of a white
space, so a text is encoded word by word and each worker keeps the ids of words
it has met. The result equals encoding the whole text at once. Arrow finds the
distinct words of many texts at once, so Python handles each of them only once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4  # ids travel as little-endian unsigned 32-bit integers

_RUNS = re.compile(r"\s*\S+|\s+")
_CONTROL_SPACE = re.compile("[\x1c-\x1f]")  # white space to Python, symbols to the encoder


class _Irregular(Exception):
    """A word has white space at an end, so its neighbours matter."""


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte:
    the byte's own character where it prints, else the next one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Ids, as bytes, of words that follow a single space; a word that begins a
    line is held with its line break in front.

    For byte-level BPE tokenizers that keep a run of letters in one piece. Such a
    run goes straight to the model, anything else through the whole tokenizer.
    Holds at most max_words entries and then starts afresh, so its memory is
    bounded whatever the corpus holds.
    """

    def __init__(self, path: str, max_words: int = 1_000_000) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._normalizer = self._tokenizer.normalizer
        self._lowers = self._normalizer is not None and (
            self._normalizer.normalize_str("aZ\u00c9") == "az\u00e9"
        )
        self._letters = _byte_letters()
        # what a word's piece starts with: the space before it, or nothing
        self._lead = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self._max_words = max_words
        self._break = self._ids("\n")
        self._marks: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _letter_ids(self, word: str, lead: str) -> bytes:
        if self._normalizer is not None:
            if self._lowers and max(word) < "\u0100":  # Latin-1 letters have one lower case
                word = word.lower()
            else:
                word = self._normalizer.normalize_str(word)
        if not word.isascii():  # ASCII letters stand for themselves
            word = word.encode().decode("latin-1").translate(self._letters)
        piece = lead + word
        return array("I", [t.id for t in self._model.tokenize(piece)]).tobytes()

    def _mark_ids(self, marks: str) -> bytes:
        """Ids of punctuation that ends a word; only short runs are kept."""
        ids = self._marks.get(marks)
        if ids is None:
            ids = self._ids(marks)
            if len(marks) <= 3:
                self._marks[marks] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        ids = self._word_ids(word)
        if len(self) >= self._max_words:
            self.clear()
        self[word] = ids
        return ids

    def _word_ids(self, word: str) -> bytes:
        if word.isalpha():
            return self._letter_ids(word, self._lead)
        if not word or word[-1].isspace() or word[0].isspace() and word[0] != "\n":
            raise _Irregular
        letters = word.rstrip(punctuation)
        marks = self._mark_ids(word[len(letters) :]) if letters != word else b""
        if marks and letters.isalpha():
            return (self.get(letters) or self._letter_ids(letters, self._lead)) + marks
        if word[0] != "\n":
            return self._ids(" " + word)
        if word[1].isspace():
            raise _Irregular
        if letters[1:].isalpha():
            return self._break + self._letter_ids(letters[1:], "") + marks
        return self._ids(word)

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for an empty or missing one."""
        if not text:
            return b""
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            if first and not first[-1].isspace():
                return self._ids(first) + b"".join(map(self.__getitem__, rest))
        except _Irregular:
            pass
        if _CONTROL_SPACE.search(text):
            return self._ids(text)
        return b"".join(map(self._ids, _RUNS.findall(text)))

    def encode_all(self, texts: pa.Array, part_bytes: int = 8 << 20) -> Iterator[bytes]:
        """What `encode` gives for each text of a column.

        About part_bytes of text are split into words at once: more find more repeated
        words, and take several times as much memory.
        """
        rows = max(1, len(texts) * part_bytes // max(1, texts.nbytes))
        for start in range(0, len(texts), rows):
            yield from self._encode_part(texts.slice(start, rows))

    def _encode_words(self, words: pa.Array, counts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The ids of distinct words, and which of them are irregular."""
        known, irregular = [], np.zeros(len(words), bool)
        for i, (word, n) in enumerate(zip(words.to_pylist(), counts.tolist())):
            try:  # most distinct words are rare, so only those that repeat are kept
                known.append(self[word] if n > 1 else self.get(word) or self._word_ids(word))
            except _Irregular:
                known.append(b"")
                irregular[i] = True
        return pa.array(known, pa.large_binary()), irregular

    def _encode_part(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " \n"), " ")
        starts = words.offsets.to_numpy()
        distinct = words.values.dictionary_encode()
        which = distinct.indices.to_numpy()
        known, irregular = self._encode_words(distinct.dictionary, np.bincount(which))
        ids = known.take(distinct.indices)
        ends = np.frombuffer(ids.buffers()[1], "<i8")
        data = memoryview(ids.buffers()[2])
        # a text's first word has no space before it
        firsts = words.values.take(pa.array(starts[:-1])).to_pylist()
        odd = np.logical_or.reduceat(irregular[which], starts[:-1]).tolist()
        for i, (first, begin, end) in enumerate(zip(firsts, ends[starts[:-1] + 1].tolist(), ends[starts[1:]].tolist())):
            yield self.encode(texts[i].as_py()) if odd[i] else self._ids(first) + data[begin:end]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between batches."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark spreads the work already
    return WordEncoder(path)
