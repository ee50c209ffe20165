"""Token ids of whole texts with a public byte-level BPE vocabulary.

Words repeat far more often than they differ, so each worker remembers the ids of the words it has
met and looks whole arrays of words up at once. Texts are only cut where the vocabulary's own
pattern always cuts: before a space that leads into a word, around line ends, and between a letter
and a full stop or comma.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import sentencepiece
import tiktoken

from keyflow.llm import textscan

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the public vocabulary cuts text before merging bytes."""

_REMEMBERED = 1_500_000
_SPACE, _LINE_END = 0x20, 0x0A
_VISIBLE = np.array([0x20 < b < 0x7F for b in range(256)])
_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_STOP = np.isin(np.arange(256), [0x2C, 0x2E])
# Characters beyond ASCII that may be white space begin with one of four bytes.
_SOLID = _VISIBLE | (np.arange(256) >= 0xC3) & ~np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])


def vocabulary(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Bytes of every token and its id, from `<folder>/<name>.tiktoken` (folder: TOKENIZER_DIR if not given)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    begins, ends = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0]
    start = np.zeros(len(data), bool)
    before, here = data[:-1], data[1:]
    leads = ((before == _SPACE) | (before == _LINE_END)) & _SOLID[here]
    start[:-1] = leads
    start[ends - 1] = False
    start[1:] |= leads & (before == _LINE_END)
    start[1:] |= (here == _LINE_END) & _VISIBLE[before]
    start[1:] |= _STOP[here] & _LETTER[before]
    start[begins] = True
    return np.flatnonzero(start)


class TokenIds:
    """Encodes many texts at once. Special tokens' names count as ordinary text."""

    def __init__(self, name: str = "byte_bpe_50k", folder: str | None = None, remembered: int = _REMEMBERED):
        self.tokens = vocabulary(name, folder)
        self._encode = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=self.tokens, special_tokens={}).encode_ordinary
        self._cut, self._most = _chunk_starts, remembered
        self.sizes = np.zeros(max(self.tokens.values()) + 1, np.int64)
        """Bytes of every token, by id."""
        for token, number in self.tokens.items():
            self.sizes[number] = len(token)
        self._forget()

    def _forget(self) -> None:
        self._codes = np.zeros(0, np.uint64)  # hashes of known chunks in ascending order,
        self._spans = np.zeros((0, 2), np.int64)  # and where their ids lie
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        # Chunks that begin with a space can't join the one before, so they are encoded together.
        spaced = (data[starts] == _SPACE) & (ends - starts > 1)
        spaced[spaced] = _SOLID[data[starts[spaced] + 1]]
        order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
        text = data.tobytes()
        raw = [text[s:e] for s, e in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
        joined = int(spaced.sum())
        ids = np.array(self._encode(b"".join(raw[:joined]).decode()), np.uint32)
        sizes = np.cumsum([len(r) for r in raw[:joined]], dtype=np.int64)
        stops = np.searchsorted(np.cumsum(self.sizes[ids]), sizes) + 1 if joined else np.zeros(0, np.int64)
        single = [np.array(self._encode(r.decode()), np.uint32) for r in raw[joined:]]
        ids = np.concatenate([ids, *single])
        stops = np.concatenate([stops, (stops[-1] if joined else 0) + np.cumsum([len(x) for x in single], dtype=np.int64)])
        spans = np.stack([np.concatenate([[0], stops[:-1]]), stops], axis=1) + len(self._ids)
        codes, spans = codes[order], spans[np.argsort(codes[order])]
        codes = np.sort(codes)
        place = np.searchsorted(self._codes, codes)
        self._codes, self._spans = np.insert(self._codes, place, codes), np.insert(self._spans, place, spans, axis=0)
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and the offsets of the texts in them; data as from textscan.flat."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self._codes) > self._most:
            self._forget()
        starts = self._cut(data, offsets)
        ends = np.append(starts[1:], len(data))
        codes, first, which = np.unique(textscan.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self._codes, codes)
        new = np.ones(len(codes), bool)
        inside = place < len(self._codes)
        new[inside] = self._codes[place[inside]] != codes[inside]
        if new.any():
            self._learn(codes[new], data, starts[first[new]], ends[first[new]])
            place = np.searchsorted(self._codes, codes)
        begin, stop = self._spans[place].T
        sizes = (stop - begin)[which]
        ahead = np.cumsum(sizes)
        ids = self._ids[np.arange(ahead[-1]) + np.repeat(begin[which] - ahead + sizes, sizes)]
        return ids, np.append(0, ahead)[np.searchsorted(starts, offsets)]


def _gap_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    start = np.zeros(len(data), bool)
    start[1:] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


class PieceIds(TokenIds):
    """Encodes many texts at once with a sentencepiece model whose pieces have spaces only in front.

    Texts must begin with the space that the model itself would add, and must not hold the character
    U+2581, which such models take for a space.
    """

    def __init__(self, name: str = "piece_bpe_32k", folder: str | None = None, remembered: int = _REMEMBERED):
        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.model"))
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.sizes = np.array([1 if model.is_byte(i) else len(p.replace("\u2581", " ").encode()) for i, p in enumerate(pieces)], np.int64)
        # A word in front keeps leading spaces whole, as no piece reaches from a letter over a space.
        lead = len(model.encode("a"))
        self._encode = lambda text: model.encode("a" + text)[lead:]
        self._cut, self._most = _gap_starts, remembered
        self._forget()
