"""Exact, fast token ids of whole texts from a ``tokenizers`` file.

A tokenizer of this kind never joins characters across the gap between two words, so a text's ids are its words'
ids in a row.  :class:`Encoder` encodes each different word once, many words per call, and looks the rest up.  A text that
names one of the tokenizer's own tokens, such as ``<|endoftext|>``, gets that token's id there, as the library gives it.
"""

from __future__ import annotations

import functools
import os
import re
import threading
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words with the one space before them, and the rest of the white space as the tokenizers' own patterns cut it.
PIECES = re.compile(r" ?[^ \n]+|[ \n]+(?=[ \n][^ \n])|[ \n]+$|[ \n]")
#: White space other than spaces and line feeds: such texts are encoded whole.
OTHER_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Texts with other white space, or with more than one space or line feed between two words.
UNEVEN = f"[\\x00{OTHER_SPACE.pattern[1:]}|[ \n][ \n]"
MARKS = ".,;:!?*#$%&|"
#: A single space between words, where a long text may be cut without changing its ids.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Words learnt before those that weren't used since the last such count are forgotten.
WORDS_KEPT = 500_000
#: A worker that has had nothing to encode for so long forgets all words: other operators need its memory.
IDLE_SECONDS = 10
LONGEST = 1 << 18
#: The tokenizers library takes longer for each word the longer the text is.
WORDS_A_CALL = 100


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, which is what the operators take: executors then need no such file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


_encoder = functools.lru_cache(maxsize=2)(lambda tokenizer: Encoder(tokenizer))
_forget = threading.Timer(0, _encoder.cache_clear)


def encoder(tokenizer: str) -> Encoder:
    """One encoder, with the words it knows, for all tasks of a Python worker until it is idle."""
    global _forget
    _forget.cancel()
    _forget = threading.Timer(IDLE_SECONDS, _encoder.cache_clear)
    _forget.daemon = True
    _forget.start()
    return _encoder(tokenizer)


class Encoder:
    """Turns texts into ids as little-endian unsigned 32-bit integers.  A null text is an empty one."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._named = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._separator, self._separator_id = next(
            ((s, self._ids(f"a{s}b")[1]) for s in ("\n", " \x01 ") if self._splits(s)), (None, None))
        # Marks after a letter are words of their own to these tokenizers.
        self._marks = MARKS if self._ids("ab" + MARKS) == self._ids("ab") + self._ids(MARKS) else ""

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids  # doesn't track places in the text

    def _splits(self, separator: str) -> bool:
        """Whether the separator adds one id of its own between words, whatever they are."""
        words = ["a", " b", ".", " 7", "'s"]
        got = self._ids(separator.join(words))
        own = got[1:2]
        want = functools.reduce(lambda x, y: x + own + y, map(self._ids, words))
        return len(own) == 1 and got == want and got.count(own[0]) == len(words) - 1

    def _whole(self, text: str) -> bytes:
        """Ids of a text without the word table; long texts are cut where it can't matter."""
        out, at = [], 0
        while at < len(text):
            cut = SAFE_CUT.search(text, at + LONGEST)
            end = cut.start() if cut else len(text)
            out.append(np.array(self._ids(text[at:end]), "<u4").tobytes())
            at = end
        return b"".join(out)

    def _learn(self, words: set[str]) -> None:
        if len(self._known) > WORDS_KEPT:
            self._known, self._older = {}, self._known
        new = words.difference(self._known)
        again = {w for w in new if w in self._older} if self._older else set()
        self._known.update(zip(again, map(self._older.__getitem__, again), strict=True))
        new -= again
        marks = set(self._marks)
        ends = {w: w[len(w.rstrip(self._marks)) :] for w in new if w[-1:] in marks}
        ends = {w: end for w, end in ends.items() if w[: -len(end)][-1:].lower().isalpha()}
        new -= ends.keys()
        new |= {w[: -len(end)] for w, end in ends.items()} | set(ends.values())
        self._encode(new.difference(self._known))
        self._known.update((w, self._known[w[: -len(end)]] + self._known[end]) for w, end in ends.items())

    def _encode(self, new: set[str]) -> None:
        mark = (self._separator or "").strip(" ")
        plain = [w for w in new if self._separator and not w.isspace() and mark not in w]
        for i in range(0, len(plain), WORDS_A_CALL):
            part = plain[i : i + WORDS_A_CALL]
            ids = np.array(self._ids(self._separator.join(part)), "<u4")
            cuts = np.flatnonzero(ids == self._separator_id) * 4
            raw = ids.tobytes()
            places = map(slice, [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(raw)])
            if len(cuts) + 1 == len(part):
                self._known.update(zip(part, map(raw.__getitem__, places), strict=True))
        for w in new.difference(self._known):
            self._known[w] = self._whole(w)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        texts = [text or "" for text in texts]
        uneven = pc.match_substring_regex(pa.array(texts, pa.large_string()), UNEVEN).to_pylist()
        named = [any(name in text for name in self._named) for text in texts]
        cut = [None if name else pieces(text) if odd else [] for text, odd, name in zip(texts, uneven, named, strict=True)]
        plain = [text for text, odd, name in zip(texts, uneven, named, strict=True) if not odd and not name]
        words = _plain_words(plain)
        places = words.values.dictionary_encode()
        different = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(different).union(*(x for x in cut if isinstance(x, list))))
        found = pa.array(map(self._known.__getitem__, different), pa.large_binary()).take(places.indices)
        ends = iter(np.append(0, np.cumsum(pc.binary_length(found).to_numpy()))[words.offsets.to_numpy()].tolist())
        ids, start = memoryview(found.buffers()[2] or b""), next(ends)
        for text, x in zip(texts, cut, strict=True):
            if x == []:
                end = next(ends)
                yield bytes(ids[start:end])
                start = end
            else:
                yield b"".join(map(self._known.__getitem__, x)) if isinstance(x, list) else self._whole(text)


def _plain_words(texts: list[str]) -> pa.ListArray:
    """The pieces of each text whose words all have one space or line feed between them."""
    marked = pa.array(texts, pa.large_string())
    for space, pieces_of_it in ((" ", "\0 "), ("\n", "\0\n\0")):
        marked = pc.replace_substring(marked, space, pieces_of_it)
    return pc.split_pattern(marked, "\0")


def pieces(text: str) -> list[str] | str:
    """A text in pieces that are encoded alone; the text itself if it holds other white space than this knows."""
    if OTHER_SPACE.search(text):
        return text
    return PIECES.findall(text)


def in_slices(texts: list[str | None], characters: int = 1 << 22) -> Iterator[slice]:
    """Slices of a list that each hold about so many characters, so that long texts don't add up in memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
