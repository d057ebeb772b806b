"""Token ids of whole texts, found for many texts at once, with the words met before remembered in each worker."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED = 1_000_000
#: Texts encoded at once, in bytes; a longer text is encoded alone.
AT_ONCE = 1 << 24
#: Byte-level models write a byte that isn't printable in Latin-1 as one of the characters from 256 on.
HIDDEN = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}

#: ASCII marks but the apostrophe, which begins word endings such as 's.
MARKS = string.punctuation.replace("'", "")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ends(lists: pa.Array) -> np.ndarray:
    """Where each value ends in the data of an array of strings, bytes or lists, after a first 0."""
    return np.frombuffer(lists.buffers()[1], "<i4", lists.offset + len(lists) + 1)[lists.offset :]


class Encoder(dict):
    """Maps a blank-separated chunk of text to its ids as bytes.

    A tokenizer that marks the ends of words never joins text across blanks, so each
    different chunk of a batch is encoded once, and most words have been met before. Other
    tokenizers get whole texts. At most ``REMEMBERED`` words are kept, then it starts anew.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.by_chunk = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha() and (chunk.isascii() or max(chunk) < "İ"):  # one word of plain letters: no need to normalise and split it
            word = chunk.lower()
            word = word if chunk.isascii() else word.encode().decode("latin-1").translate(HIDDEN)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(word)])
        else:
            ids = self._encode(chunk)
        if len(chunk) < 100:
            self[chunk] = ids
        return ids

    def _each(self, chunks: pa.Array) -> pa.Array:
        """The ids of each chunk, looked up once for each different one."""
        coded = chunks.dictionary_encode()
        ids = pa.array(list(map(self.__getitem__, coded.dictionary.to_pylist())), pa.binary())
        if len(self) > REMEMBERED:
            self.clear()
        return ids.take(coded.indices)

    def _chunks(self, chunks: pa.Array) -> pa.Array:
        """The ids of each chunk. Marks after a word of letters are a word of their own."""
        marked = pc.match_substring_regex(chunks, rf"^\pL+[{''.join(map(chr(92).__add__, MARKS))}]+$")
        words = pc.if_else(marked, pc.ascii_rtrim(chunks, MARKS), chunks)
        marks = pc.if_else(marked, pc.replace_substring_regex(chunks, r"^\pL+", ""), "")
        return pc.binary_join_element_wise(self._each(words), self._each(marks), b"")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each with ``end_id`` at its end, and where each text ends (after a first 0)."""
        texts = texts.fill_null("")
        if self.by_chunk:
            lists = pc.ascii_split_whitespace(texts)
            coded = lists.flatten().dictionary_encode()
            found, ends = self._chunks(coded.dictionary).take(coded.indices), _ends(lists)
        else:
            found, ends = pa.array(map(self._encode, texts.to_pylist()), pa.binary()), np.arange(len(texts) + 1)
        ends = _ends(found)[ends - ends[0]].astype(np.int64) // 4
        ids = np.frombuffer(found.buffers()[2] or b"", "<u4", ends[-1])
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file."""
    return Encoder(path)


def in_groups(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``AT_ONCE`` bytes of text at most."""
    for batch in batches:
        group = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def as_binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The ids between one end and the next as the bytes of little-endian unsigned 32-bit numbers."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype("<i4")), pa.py_buffer(ids.astype("<u4"))])


def id_bits(path: str) -> int:
    """Bits that hold any id of the vocabulary."""
    return max(1, (Tokenizer.from_file(path).get_vocab_size() - 1).bit_length())
