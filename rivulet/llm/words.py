"""Columns of texts cut into words, so that a tokenizer sees each distinct word once.

A word begins at a space that follows a visible character; what stands before
the first one belongs to the first word. Words joined together are the text
again. The tokenizers used here start anew at such places, so the tokens of a
text are those of its words.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa


def string_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column without nulls."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    return at, np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)


def follows_letter(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a visible character ends at each position of UTF-8 ``data``."""
    last, second, third = (data[np.maximum(at - i, 0)] for i in (1, 2, 3))
    # Two- and three-byte characters of the ranges that hold no white space.
    wide = (last >= 0x80) & ((second >= 0xC3) | (second >= 0x80) & (third >= 0xE4))
    return (last > 0x20) & (last < 0x7F) | wide


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions of the spaces in UTF-8 ``data`` at which a word begins."""
    at = np.flatnonzero(data == 0x20)
    at = at[at > 0]
    return at[follows_letter(data, at)]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of all texts, and for each text the number of its first word
    (with one more number for the end)."""
    at, data = string_parts(texts)
    low, high = int(at[0]), int(at[-1])
    starts = np.unique(np.concatenate([word_starts(data[low:high]) + low, at[:-1]]))
    starts = starts[starts < high]
    offsets = np.append(starts, high).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), texts.buffers()[2])
    return np.searchsorted(starts, at), words.dictionary_encode()


def take_lists(values: np.ndarray, at: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists ``index`` of those that ``at`` marks in ``values``, one after another, and their offsets."""
    lengths = np.diff(at)[index]
    ends = np.append(0, np.cumsum(lengths))
    return values[np.arange(ends[-1]) + np.repeat(at[:-1][index] - ends[:-1], lengths)], ends


def bytes_by_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: this is its byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


# --- lower-case words with word ends -------------------------------------------

#: Letters of these words are single code points whose lower case has no special rules.
_PLAIN = re.compile(r"[!-~ À-ÖØ-öø-ÿ]*")
#: How the tokenizer splits lower-case text of such characters.
_PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ a-z0-9ß-öø-ÿ]+")
_END, _NEXT = "\x00", "\x01\x00"


class WordTokenizer:
    """Ids of words under a BPE model with word ends, lower case and dropped white space.

    Plain words go through ``tiktoken`` all at once, with the end of a word as a
    byte of its own that merges first; that is several times as fast as the
    tokenizer itself, which encodes the other words.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        byte_of = bytes_by_letter()

        def raw(token: str) -> bytes:
            end = token.endswith("</w>")
            return bytes(byte_of[c] for c in token.removesuffix("</w>")) + _END.encode() * end

        known = {raw(t): i for t, i in model["vocab"].items() if not re.fullmatch(r"<\|\w+\|>", t)}
        order = [bytes([b]) for b in range(256)] + [bytes([b, 0]) for b in range(1, 256)]
        order += [raw(a) + raw(b) for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
        self.ids = np.array([known.get(t, -1) for t in order], np.int32)
        self.quick = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                       mergeable_ranks={t: i for i, t in enumerate(order)})
        self.next_word = self.quick.encode_ordinary(_NEXT)[0]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and the offsets of each word's ids."""
        plain = [_PLAIN.fullmatch(w) is not None and "<|" not in w for w in words]
        joined = _NEXT.join(_PART.sub(rf"\g<0>{_END}", w.lower()).replace(" ", "") for w, p in zip(words, plain, strict=True) if p)
        quick = np.array(self.quick.encode_ordinary(joined), np.int64)
        ends = quick == self.next_word
        lengths = np.zeros(len(words), np.int64)
        if any(plain):
            lengths[plain] = np.bincount(np.cumsum(ends)[~ends], minlength=sum(plain))
        rest = [e.ids for e in self.whole.encode_batch_fast([w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False)]
        lengths[np.logical_not(plain)] = [len(r) for r in rest]
        at = np.append(0, np.cumsum(lengths))
        ids = np.empty(at[-1], np.int32)
        own = np.repeat(np.array(plain, bool), lengths)
        ids[own] = self.ids[quick[~ends]]
        ids[~own] = [i for r in rest for i in r]
        return ids, at


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer in the file ``path``, loaded once per process."""
    return WordTokenizer(path)
