"""Token ids of texts by a word-level BPE vocabulary, with a memory of words already encoded.

The vocabulary never joins characters across white space, so a text's ids are those of its words one
after another. Most words of a corpus are repeats: each worker encodes a word once and keeps its ids.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Words a worker remembers before it starts afresh: some 200 MB at most.
REMEMBERED = 1_000_000

_MARKED = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]+)")  # letters, then ASCII punctuation
_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, without special tokens."""

    def __init__(self, vocabulary: str) -> None:
        self.whole = Tokenizer.from_str(vocabulary)
        # Words of letters alone need no splitting, which is the costliest step.
        self.letters = Tokenizer.from_str(vocabulary)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.whole.get_vocab_size(), dtype=bool)
        self.ends_word[[at for token, at in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text, four bytes an id; null is an empty text."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.string())
        lines = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        words = pc.split_pattern(lines, " ")
        distinct = pc.list_flatten(words).dictionary_encode()
        # Joined and cut again, since that is far faster than taking word after word out of an array.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(distinct.dictionary)], distinct.dictionary), "\n")
        vocabulary = joined[0].as_py().split("\n") if len(distinct) else []
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        # Each distinct word is looked up once; its ids are then copied to all places where it stands.
        found = list(map(self.known.get, vocabulary))
        if None in found:
            self._learn({word for word, ids in zip(vocabulary, found) if ids is None})
            found = list(map(self.known.get, vocabulary))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        at = distinct.indices.to_numpy(zero_copy_only=False)
        sizes, starts = sizes[at], starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        data = ids.tobytes()
        bounds = (4 * ends[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]).tolist()
        return [data[start:end] for start, end in zip(bounds, bounds[1:])]

    def _learn(self, words: set[str]) -> None:
        marked = {word: match.groups() for word in words if (match := _MARKED.fullmatch(word))}
        parts = (words - marked.keys()).union(*marked.values()) - self.known.keys()
        # Lower-casing the one letter that becomes two characters would leave more than letters.
        plain = [word for word in parts if word.isalpha() and "İ" not in word]
        for start in range(0, len(plain), 1000):
            portion = plain[start:start + 1000]
            encoded = self.letters.encode_batch_fast([" ".join(portion)], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, dtype="<u4")
            self._keep(portion, ids, np.flatnonzero(self.ends_word[ids]) + 1)
        rest = list(parts.difference(plain))
        if rest:
            encoding = self.whole.encode(rest, is_pretokenized=True, add_special_tokens=False)
            word_of = np.array(encoding.word_ids, dtype=np.int64)
            self._keep(rest, np.array(encoding.ids, dtype="<u4"), np.searchsorted(word_of, np.arange(len(rest)), "right"))
        for word, (letters, marks) in marked.items():
            self.known[word] = self.known[letters] + self.known[marks]

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[word] = data[start:end]
            start = end


def word_encoder(vocabulary: str) -> WordEncoder:
    """This worker's encoder for a vocabulary, given as the text of its file."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]
