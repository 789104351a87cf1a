"""Fast tokenisation for vocabularies that drop white space and never join words.

Such a tokenizer gives each word the same ids wherever it stands, so every
distinct word is tokenised once per worker and texts are put together from
the stored ids.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Stored words; beyond it only the common ones stay.
MOST_WORDS = 400_000
# Words that stay, also between tasks: those that most blocks of text had.
COMMON_WORDS = 100_000
# Bytes of text handled at once, and new words tokenised at once.
BLOCK, NEW = 3 << 20, 16_000
PUNCTUATION = ".,!?;:"


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of each run of ``sizes[i]`` from ``starts[i]``, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class WordTokenizer:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        self.normalizer = self.model.normalizer
        apart = [i for w in ("to", "see.", "A", "\u00e9t\u00e9") for i in self._ids(w)]
        if self._ids(" to  see. A\n\u00e9t\u00e9 ") != apart:
            raise ValueError(f"{path} does not tokenise words one by one")
        vocabulary = self.model.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        # Latin letters that stay letters; words made of them need no look at their normal form.
        self.letters: frozenset[str] = frozenset()
        self.letters = frozenset(c for c in map(chr, range(0x250)) if self._is_letters(c))
        self._clear()

    def _ids(self, text: str) -> list[int]:
        return self.model.encode(text, add_special_tokens=False).ids

    def _is_letters(self, word: str) -> bool:
        """Whether a word has nothing but letters, also in the form that the tokenizer gives it."""
        return self.letters.issuperset(word) and word != "" or word.isalpha() and (word.isascii() or self.normalizer is None or self.normalizer.normalize_str(word).isalpha())

    @staticmethod
    @cache
    def shared(path: str) -> WordTokenizer:
        """The worker's tokenizer for a file, kept between tasks."""
        return WordTokenizer(path)

    def forget_rare(self) -> None:
        """Forget all stored words but the most common, so that an idle worker holds little memory."""
        seen = self.seen[:len(self.place)]
        kept = np.flatnonzero(seen > 1)
        kept = np.sort(kept[np.argsort(-seen[kept], kind="stable")[:COMMON_WORDS]])
        words = np.array(list(self.place), object)[kept].tolist()
        sizes = self.starts[kept + 1] - self.starts[kept]
        ids, seen = self.ids[_spread(self.starts[kept], sizes)], seen[kept]
        self._clear()
        self._store(words, ids, sizes)
        self.seen[:len(seen)] = seen

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint16 if len(self.ends_word) <= 1 << 16 else np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 16, np.int64)
        self.seen = np.zeros(1 << 16, np.int32)  # blocks that had the word

    def _store(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        n, more = len(self.place), len(words)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        while n + more + 1 > len(self.starts):
            self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
            self.seen = np.concatenate((self.seen, np.zeros_like(self.seen)))
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[n + 1:n + more + 1] = self.used + np.cumsum(sizes)
        self.used += len(ids)
        self.place.update(zip(words, range(n, n + more)))

    def _learn(self, words: list[str]) -> None:
        """Tokenise words that are not stored yet."""
        plain = [w for w in words if self._is_letters(w)]
        # Many at once: a run of letters ends with the id that ends a word.
        joined = [" ".join(plain[i:i + 2000]) for i in range(0, len(plain), 2000)]
        if joined:
            ids = np.concatenate([np.array(e.ids, np.int64) for e in
                                  self.model.encode_batch_fast(joined, add_special_tokens=False)])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(plain):
                self._store(plain, ids, np.diff(ends, prepend=0))
                words = [w for w in words if w not in self.place]
        if words:
            each = [e.ids for e in self.model.encode_batch_fast(words, add_special_tokens=False)]
            self._store(words, np.array([i for ids in each for i in ids], np.int64),
                        np.fromiter(map(len, each), np.int64, len(each)))

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places of each word and of the punctuation split off its end (-1: none)."""
        place = self.place
        heads = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
        tails = np.full(len(words), -1)
        unknown = np.flatnonzero(heads < 0)
        parts = []
        for w in map(words.__getitem__, unknown.tolist()):
            head = w.rstrip(PUNCTUATION) if w[-1] in PUNCTUATION else ""
            parts.append((head, w[len(head):]) if self._is_letters(head) else (w, ""))
        new = [w for w in {w for pair in parts for w in pair} if w and w not in place]
        for at in range(0, len(new), NEW):
            self._learn(new[at:at + NEW])
        heads[unknown] = [place[head] for head, _ in parts]
        tails[unknown] = [place[tail] if tail else -1 for _, tail in parts]
        self.seen[heads] += 1
        return heads, tails

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """``(position, ids)`` of each text in turn; a null text has no ids."""
        sizes = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(float))
        at = 0
        while at < len(texts):
            n = max(int(np.searchsorted(np.cumsum(sizes[at:]), BLOCK)), 1)
            yield from self._encode_block(at, texts.slice(at, n))
            at += n

    def _encode_block(self, first: int, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        if len(self.place) > MOST_WORDS:
            self.forget_rare()
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        words = split.flatten()
        filled = pc.not_equal(words, "")
        kept = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False).astype(np.int64))))
        offsets = split.offsets.to_numpy()
        bounds = kept[offsets - offsets[0]]
        coded = words.filter(filled).dictionary_encode()
        heads, tails = self._look_up(coded.dictionary.to_pylist())
        # First the ids of every distinct word, then from these the ids of all words in turn.
        places = np.stack((heads, tails), axis=1).ravel()
        sizes = np.where(places >= 0, self.starts[places + 1] - self.starts[places], 0)
        known = self.ids[_spread(self.starts[places], sizes)]
        starts, sizes = np.cumsum(sizes)[1::2] - sizes[::2] - sizes[1::2], sizes[::2] + sizes[1::2]
        codes = coded.indices.to_numpy(zero_copy_only=False)
        ids = known[_spread(starts[codes], sizes[codes])]
        cuts = np.concatenate(([0], np.cumsum(sizes[codes])))[bounds]
        for i in range(len(texts)):
            yield first + i, ids[cuts[i]:cuts[i + 1]].astype(np.uint32)
