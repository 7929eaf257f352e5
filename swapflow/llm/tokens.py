"""Token ids exactly as the ``tokenizers`` library gives them, with pieces of text remembered."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# A space between two white-space characters may belong to one token with both; others begin a new token.
INSIDE_RUN = re.compile(r"\s \s")
CUT = re.compile(r"(?<=\S) | (?=\S)")
SLICE_CHARS = 1_000_000

# A word of letters that have one code point each and no context when lowered, and the marks that may follow it.
# An apostrophe may begin a word's ending, and a less-than sign a special token.
WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]{0,4})")
WORD_END = "</w>"


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_of_character() -> dict[str, int]:
    """The byte that each character stands for in vocabularies of byte-level tokenizers."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordMerger:
    """Merges the bytes of plain words, many in one call and with the same result as the library.

    ``tiktoken`` merges by vocabulary rank. A NUL ends each word: for vocabularies
    that mark word ends it takes the mark's place, for others it is a token of its own.
    """

    def __init__(self, library: Tokenizer):
        vocabulary = library.get_vocab(with_added_tokens=False)
        byte = byte_of_character()
        self.marked = any(t.endswith(WORD_END) for t in vocabulary)
        self.lower = library.encode("A", add_special_tokens=False).ids == library.encode("a", add_special_tokens=False).ids

        def raw(token: str) -> bytes:
            ends = token.endswith(WORD_END)
            return bytes(byte[c] for c in token.removesuffix(WORD_END)) + b"\0" * ends

        ranks = {raw(t): i for t, i in vocabulary.items()}
        self.core = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00" if self.marked else r"[^\x00]+|\x00",
                                      mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for t, i in ranks.items() if (t.endswith(b"\0") and len(t) > 1 if self.marked else t == b"\0")]] = True

    def encode(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        text = "\0".join(words) + "\0"
        if self.marked:
            text = text.replace(" ", "")
        ids = np.array(self.core.encode_ordinary(text.lower() if self.lower else text), "<u4")
        stops = np.flatnonzero(self.ends[ids])
        starts = np.concatenate(([0], stops[:-1] + 1)) * 4
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(starts.tolist(), ((stops + self.marked) * 4).tolist())]


class Encoder:
    """Encodes texts piece by piece, each frequent piece only once.

    Tokenizers that split words before merging never join what stands before a
    single space with what follows it. So a text is cut at its spaces, and the
    ids of up to ``max_pieces`` pieces are kept. Texts that hold a special
    token's string are encoded whole, since such a string breaks runs of spaces.
    """

    def __init__(self, path: str, max_pieces: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.max_pieces = max_pieces
        self.pieces: dict[str | tuple[str], bytes] = {}  # a string stands for itself after a space
        self.words = WordMerger(self.library)
        self.marks = {"": b""}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: Iterable[str | tuple[str]]) -> None:
        plain, other, texts = [], [], []
        for piece in new:
            text = " " + piece if isinstance(piece, str) else piece[0]
            match = WORD.fullmatch(text)
            if match:
                plain.append((piece, match[1], match[2]))
            else:
                other.append(piece)
                texts.append(text)
        marks = list({mark for _, _, mark in plain}.difference(self.marks))
        self.marks.update(zip(marks, self._whole(marks)))
        words = list({word for _, word, _ in plain})
        ids = dict(zip(words, self.words.encode(words)))
        self.pieces.update((piece, ids[word] + self.marks[mark]) for piece, word, mark in plain)
        self.pieces.update(zip(other, self._whole(texts)))

    def _slice(self, texts: list[str]) -> list[bytes]:
        cut = [[] if any(s in t for s in self.special) else (CUT.split(t) if INSIDE_RUN.search(t) else t.split(" ")) for t in texts]
        for parts in cut:
            parts[:1] = [(p,) for p in parts[:1]]  # no space before it
        if len(self.pieces) > self.max_pieces:
            self.pieces.clear()
        self._learn(set().union(*cut).difference(self.pieces))
        known = self.pieces.__getitem__
        return [b"".join(map(known, parts)) if parts else self._whole([t])[0] for parts, t in zip(cut, texts)]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        held, chars = [], 0
        for text in texts:
            held.append(text)
            chars += len(text)
            if chars >= SLICE_CHARS:
                yield from self._slice(held)
                held, chars = [], 0
        yield from self._slice(held)


@lru_cache(maxsize=2)
def encoder(path: str, max_pieces: int = 400_000) -> Encoder:
    """The encoder of this Python process for the tokenizer file at ``path``."""
    return Encoder(path, max_pieces)
