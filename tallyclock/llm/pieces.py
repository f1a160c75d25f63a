"""A fixed piece vocabulary, and where its pieces occur inside groups of equally long words."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyclock.llm.words import Words

# The character that stands for a space in the vocabulary, and the code of the same character typed in a text.
SPACE = 0x2581
TYPED_SPACE_MARK = 0x110000
BASE = np.uint64(0x9E3779B97F4A7C15)
PREFIX_BITS = 18
PREFIX_SHIFT = np.uint64(64 - PREFIX_BITS)
# Words of one length handled together.
GROUP_CELLS = 1 << 19


def vocabulary_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def hash_codes(codes: np.ndarray) -> np.uint64:
    total = np.zeros(1, np.uint64)
    for c in codes:
        total = total * BASE + np.uint64(c + 1)
    return total[0]


@dataclass
class Matches:
    """Pieces of one length: those that start at position ``s`` are ``edges[s]:edges[s + 1]`` of ``words`` and ``ids``."""

    edges: np.ndarray
    words: np.ndarray
    ids: np.ndarray

    def at(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        found = slice(self.edges[start], self.edges[start + 1])
        return self.words[found], self.ids[found]


@dataclass
class Pieces:
    """Pieces sorted by hash, apart for each length; ``size`` is the number of ids.

    ``scores`` are the logarithms of the pieces' shares, which add up to one.
    ``surfaces`` has the bytes that each id stands for, ``bytes_at`` the id of
    each single byte, which spells characters outside the vocabulary.
    """

    size: int
    keys: dict[int, np.ndarray]
    ids: dict[int, np.ndarray]
    scores: np.ndarray
    surfaces: list[bytes]
    bytes_at: np.ndarray

    def __post_init__(self) -> None:
        self.prefixes = {}
        for n, keys in self.keys.items():
            self.prefixes[n] = np.zeros(1 << PREFIX_BITS, bool)
            self.prefixes[n][keys >> PREFIX_SHIFT] = True

    @classmethod
    def load(cls, path: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        by_length: dict[int, list[tuple[np.uint64, int]]] = {}
        surfaces, bytes_at = [], np.zeros(256, np.int32)
        shares = np.zeros(model.vocab_size())
        for i in range(model.vocab_size()):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                bytes_at[int(text[3:5], 16)] = i
                surfaces.append(bytes([int(text[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                surfaces.append(b"")
            else:
                codes = np.array([ord(c) for c in text])
                by_length.setdefault(len(codes), []).append((hash_codes(codes), i))
                surfaces.append(text.replace(chr(SPACE), " ").encode())
                # The model ranks its pieces from common to rare; a rank's share falls as its inverse.
                shares[i] = 1 / (2.0 - model.get_score(i))
        scores = np.log(shares / shares.sum(), out=np.zeros(len(shares)), where=shares > 0)
        ordered = {n: sorted(found) for n, found in sorted(by_length.items())}
        return cls(
            model.vocab_size(),
            {n: np.array([k for k, _ in found], np.uint64) for n, found in ordered.items()},
            {n: np.array([i for _, i in found], np.int32) for n, found in ordered.items()},
            scores, surfaces, bytes_at,
        )

    def matches(self, codes: np.ndarray) -> dict[int, Matches]:
        """Where pieces of each length lie in the words that are the columns of ``codes``.

        A small table of hash prefixes turns most substrings away before the
        search among the sorted piece hashes.
        """
        length, count = codes.shape
        rolling, found = np.zeros(codes.shape, np.uint64), {}
        for n in range(1, min(length, max(self.keys, default=0)) + 1):
            rolling = rolling[: length - n + 1] * BASE + codes[n - 1 :] + np.uint64(1)
            if n in self.keys:
                cells = np.flatnonzero(self.prefixes[n][(rolling >> PREFIX_SHIFT).ravel()])
                hashes = rolling.ravel()[cells]
                at = np.minimum(np.searchsorted(self.keys[n], hashes), len(self.keys[n]) - 1)
                known = self.keys[n][at] == hashes
                cells = cells[known]
                edges = np.searchsorted(cells, np.arange(length - n + 2) * count)
                found[n] = Matches(edges, cells % count, self.ids[n][at[known]])
        return found


def spaced_words(texts: pa.Array) -> Words:
    """Words cut at every single space, which belongs to the word after it; a null text has none.

    The vocabulary expects a space before the first word too, so every word
    stands for one space and its own characters, which may be none.
    """
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    return Words(lists.offsets.to_numpy() - lists.offsets[0].as_py(), coded.indices.to_numpy(), coded.dictionary)


def length_groups(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the words of each length and their code points, one column a word, in groups of bounded size."""
    lengths = pc.utf8_length(words).to_numpy()
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes[codes == SPACE] = TYPED_SPACE_MARK
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    order = np.argsort(lengths, kind="stable")
    edges = np.searchsorted(lengths[order], np.unique(lengths))
    for first, last in zip(edges, [*edges[1:], len(order)]):
        n = int(lengths[order[first]])
        step = max(1, GROUP_CELLS // (n + 1))
        for at in range(first, last, step):
            group = order[at : min(at + step, last)]
            letters = codes[starts[group] + np.arange(n)[:, None]]
            yield group, np.concatenate([np.full((1, len(group)), SPACE, np.uint64), letters])
