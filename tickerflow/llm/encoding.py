"""Token ids and character offsets of whole texts, from a byte-level BPE tokenizer.

In the tokenizers this module serves, a space between two visible characters always
starts a token, and no token crosses it. Encoding the stretches between such spaces one
by one therefore gives exactly the tokens of the whole text, and a stretch that was seen
before, as most words are, need not be encoded again.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "byte_bpe_50k.json"
#: Stretches whose offsets are found in one call.
WORDS_TOGETHER = 2000

#: A space between white space (or the end) on both sides does not start a token.
_INSIDE_RUN = re.compile(r"\s (?:\s|\Z)")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Runs of Latin or Cyrillic letters, of digits and of punctuation, and single line ends
#: among them, are each one piece to the tokenizer's model. Apostrophes have rules of their own.
_LETTERS = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0400-\u0481\u048A-\u052F"
_MARKS = r"!-&(-/:-@\[-`{-~"
_PLAIN_WORD = re.compile(rf"(?!\n)(?:[{_LETTERS}0-9{_MARKS}]|\n(?=[{_LETTERS}0-9{_MARKS}]))+")
_PIECE = re.compile(rf"[{_LETTERS}]+|[0-9]+|[{_MARKS}]+|\n")
#: Byte-level vocabularies write every byte as a visible letter.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: chr(0x100 + i) for i, b in enumerate(sorted({*range(0x100)} - {*_VISIBLE}))}


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the workers."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


class _Ids(NamedTuple):
    """Token ids of several texts, one after another, and how many each text has."""

    flat: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, found: list[list[int]]) -> _Ids:
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return cls(np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths)

    def followed_by(self, *others: _Ids) -> _Ids:
        return _Ids(*map(np.concatenate, zip(self, *others)))

    def take(self, at: np.ndarray) -> _Ids:
        lengths = self.lengths[at]
        starts = (np.cumsum(self.lengths) - self.lengths)[at] - (np.cumsum(lengths) - lengths)
        places = np.repeat(starts, lengths)
        places += np.arange(len(places))
        return _Ids(self.flat[places], lengths)


class TextEncoder:
    """Encodes texts with a tokenizer given as JSON, exactly as the tokenizer itself does.

    A special token written out in a text becomes that token. The tokens of up to
    ``remembered`` stretches are kept, but of none with more than ``longest`` characters.
    """

    def __init__(self, tokenizer: str, remembered: int = 300_000, longest: int = 100):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer)
        added = self._tokenizer.get_added_tokens_decoder().values()
        # These are found wherever they stand, so texts that hold one are encoded whole.
        self._added = [token.content for token in added]
        self._remembered, self._longest = remembered, longest
        self._passing: list[str] = []
        self._forgotten = 0
        self._model = self._tokenizer.model
        rules = json.loads(tokenizer)
        splitting = rules["pre_tokenizer"] or {}
        self._plain_words = (
            rules["normalizer"] is None
            and splitting.get("type") == "ByteLevel"
            and splitting.get("use_regex", True)
        )
        self._forget_ids()
        self._spans: dict[str, bytes] = {}

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of every text, as unsigned 32-bit numbers; none for NULL."""
        texts = [text or "" for text in texts]
        by_spaces = [self._splits_at_spaces(text) for text in texts]
        order = np.argsort(np.logical_not(by_spaces), kind="stable")
        lists = pa.concat_arrays(
            [
                pc.split_pattern(pa.array(compress(texts, by_spaces), pa.large_string()), " "),
                pa.array(
                    [self._words(t) for t, plain in zip(texts, by_spaces) if not plain],
                    pa.list_(pa.large_string()),
                ),
            ]
        )
        bounds = lists.offsets.to_numpy()
        after_space = np.ones(bounds[-1], bool)
        after_space[bounds[:-1]] = False
        firsts = self._encoded(lists.values.filter(pa.array(~after_space)).to_pylist())
        places, known = self._word_ids(lists.values.filter(pa.array(after_space)))
        at = np.empty(len(after_space), np.int64)
        at[after_space] = places
        at[~after_space] = len(known.lengths) + np.arange(len(texts))
        found = known.followed_by(firsts).take(at)
        ends = np.append(0, np.cumsum(found.lengths))[bounds]
        ids = [None] * len(texts)
        for i, start, end in zip(order.tolist(), ends, ends[1:]):
            ids[i] = found.flat[start:end]
        return ids

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, _Ids]:
        """The ids of words that follow a space, and the place of each word in them."""
        different = words.dictionary_encode()
        held = pc.index_in(different.dictionary, value_set=self._known)
        new = different.dictionary.filter(held.is_null())
        learned = self._encoded_words(new.to_pylist())
        is_new = held.is_null().to_numpy(zero_copy_only=False)
        places = held.fill_null(0).to_numpy().astype(np.int64)
        places[is_new] = len(self._known) + np.arange(len(new))
        ids = self._known_ids.followed_by(learned)
        # The first words learned are mostly the frequent ones, so these stay until many
        # others have come and gone.
        short = np.flatnonzero(pc.utf8_length(new).to_numpy() <= self._longest)
        kept = short[: self._remembered - len(self._known)]
        self._passed += len(new) - len(kept)
        if self._passed > 10 * self._remembered:
            self._forget_ids()
        elif len(kept):
            self._known = pa.concat_arrays([self._known, new.take(pa.array(kept))])
            self._known_ids = self._known_ids.followed_by(learned.take(kept))
        return places[different.indices.to_numpy()], ids

    def _forget_ids(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), _Ids.of([])
        self._passed = 0

    def _encoded(self, texts: list[str]) -> _Ids:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return _Ids.of([e.ids for e in found])

    def _encoded_words(self, words: list[str]) -> _Ids:
        """Ids of words with a space before each; the model alone reads the plain ones."""
        plain, rest, used, n_used = [], [], [], []
        pieces: dict[str, int] = {}
        for i, word in enumerate(words):
            if not (self._plain_words and _PLAIN_WORD.fullmatch(word)):
                rest.append(i)
                continue
            first, *others = _PIECE.findall(word)
            used.append(pieces.setdefault(" " + first, len(pieces)))
            for piece in others:
                used.append(pieces.setdefault(piece, len(pieces)))
            plain.append(i)
            n_used.append(1 + len(others))
        flat, lengths = [], []
        tokenize = self._model.tokenize
        for piece in pieces:
            if piece.isascii() and piece != "\n":
                letters = piece.replace(" ", _BYTE_LETTERS[0x20])
            else:
                letters = piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in tokenize(letters)]
            flat += ids
            lengths.append(len(ids))
        found = _Ids(np.array(flat, np.uint32), np.array(lengths, np.int64))
        found = found.take(np.array(used, np.int64))
        ends = np.append(0, np.cumsum(found.lengths))[np.append(0, np.cumsum(n_used, dtype=np.int64))]
        whole = self._encoded([" " + words[i] for i in rest])
        order = np.argsort(np.array(plain + rest, np.int64))
        return _Ids(found.flat, np.diff(ends)).followed_by(whole).take(order)

    def spans(self, texts: list[str | None]) -> list[np.ndarray]:
        """(first, end) character of every token of every text, as rows."""
        stretches = [self._stretches(text or "") for text in texts]
        self._learn(stretches)
        found = []
        for own in stretches:
            parts = [self._spans[s] for s in own]
            spans = np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2)
            tokens = np.fromiter(map(len, parts), np.int64, len(parts)) // 8
            lengths = np.fromiter(map(len, own), np.int64, len(own))
            starts = np.repeat(np.cumsum(lengths) - lengths, tokens)
            found.append(spans + starts[:, None])
        return found

    def _splits_at_spaces(self, text: str) -> bool:
        return not (_INSIDE_RUN.search(text) or any(token in text for token in self._added))

    def _words(self, text: str) -> list[str]:
        """What stands between the spaces that start tokens."""
        if self._splits_at_spaces(text):
            return text.split(" ")
        if any(token in text for token in self._added):
            return [text]
        return _BETWEEN_WORDS.split(text)

    def _stretches(self, text: str) -> list[str]:
        first, *words = self._words(text)
        stretches = [" " + w for w in words]
        return [first, *stretches] if first else stretches

    def _learn(self, stretches: list[list[str]]) -> None:
        wanted = set().union(*stretches)
        for stretch in self._passing:
            self._spans.pop(stretch, None)
        # The first words learned are mostly the frequent ones, so these stay until many
        # others have come and gone.
        if self._forgotten > 10 * self._remembered:
            self._spans.clear()
            self._forgotten = 0
        new = list(wanted.difference(self._spans))
        full = len(self._spans) + len(new) > self._remembered
        self._passing = [s for s in new if full or len(s) > self._longest]
        self._forgotten += len(self._passing)
        for k in range(0, len(new), WORDS_TOGETHER):
            part = new[k : k + WORDS_TOGETHER]
            found = self._tokenizer.encode_batch(part, add_special_tokens=False)
            self._spans.update(zip(part, (np.array(e.offsets, np.int32).tobytes() for e in found)))


@cache
def encoder(tokenizer: str) -> TextEncoder:
    """One encoder per worker process, so that tasks share what it remembers."""
    return TextEncoder(tokenizer)
