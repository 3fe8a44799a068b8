"""Token ids of whole texts, as a tokenizer file of the tokenizers library defines them.

A plain byte-level file is encoded with tiktoken, which gives the same ids
faster. For other files a column of texts is cut before every space, each
distinct piece is encoded once, and the ids are put together with NumPy. This
gives the ids of the whole text for tokenizers that never join characters
across a single space between two words. Where white space stands on both
sides of a space the cut could matter, and the text is encoded as it is. If the
tokenizer drops white space and case and parts letters from punctuation, texts
are cut there too, so that few distinct pieces remain.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct pieces that a worker remembers before it starts anew (about 300 MB).
REMEMBERED = 1_000_000

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each Spark task has one core


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# How byte-level tokenizers split a text before they merge bytes.
_BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                     r"|\s+(?!\S)|\s+")
_BLANK = "[\\s\x0b\x1c-\x1f\x85\\p{Z}]"
# A space between two white-space characters; a cut there could change the ids.
_NEAR_BLANKS = f"{_BLANK} {_BLANK}"
# How lower-case word tokenizers split a text; what no part matches (white space) is dropped.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Punctuation at the end of a word, where no contraction can begin.
_WORD_END = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?*%$&#)]+)(\x00|$)"
# Plain words that are encoded as one text, which is faster than one by one.
WORDS_TOGETHER = 256


def _word_ids(path: str) -> bool:
    """Whether a file's ids depend on the lower-case words and the punctuation alone."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = (spec["normalizer"] or {}).get("normalizers") or []
    first = ((spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
    return ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
            and steps[1]["pattern"] == {"Regex": r"\s+"} and steps[1]["content"] == " "
            and first.get("pattern") == {"Regex": _WORD_SPLIT}
            and first["behavior"] == "Removed" and first["invert"])


def _ranked(path: str):
    """The same encoding in tiktoken, which is faster, for a plain byte-level BPE file.

    Such a file has no normaliser, and its ids follow the order of its merges,
    so the ids are the ranks. Returns None for any other file.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    vocab = model.get("vocab")
    merged = [vocab[a + b] for a, b in (m if isinstance(m, list) else m.split(" ")
                                        for m in model.get("merges") or [])]
    if (spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]
            or not split["use_regex"] or model["end_of_word_suffix"] or not merged
            or merged != [*range(256, 256 + len(merged))]):
        return None
    import tiktoken

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes shown as themselves
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in vocab.items() if i not in special}
    return tiktoken.Encoding("ranked", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                             special_tokens={})


class Encoder:
    """Encodes columns of texts with one tokenizer file, remembering pieces between columns."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ranked = _ranked(path)
        self.by_word = _word_ids(path)
        if self.by_word:
            vocab = self.tokenizer.get_vocab(with_added_tokens=True)
            ends = np.zeros(max(vocab.values()) + 1, bool)
            ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
            self.ends_word = ends
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.used = 0
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)  # piece i has the ids from ends[i] to ends[i + 1]

    def _ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum())), size

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``_ids`` for words of letters alone, whose last id marks their end."""
        ids, _ = self._ids([" ".join(words[i: i + WORDS_TOGETHER])
                            for i in range(0, len(words), WORDS_TOGETHER)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words) or (len(ids) and ends[-1] != len(ids)):
            return self._ids(words)  # some letter isn't one to the tokenizer
        return ids, np.diff(ends, prepend=0)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces."""
        if self.by_word:
            words = [p for p in pieces if p.isalpha()]
            others = [p for p in pieces if not p.isalpha()]
            pieces = words + others
            ids, size = map(np.concatenate, zip(self._word_ids(words), self._ids(others), strict=True))
        else:
            ids, size = self._ids(pieces)
        at, used = len(self.known), self.used
        if at + len(size) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(len(self.ends) + len(size), np.int64)])
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(ids), np.uint32)])
        self.ids[used: used + len(ids)] = ids
        self.ends[at + 1: at + 1 + len(size)] = used + np.cumsum(size)
        self.used += len(ids)
        self.known.update(zip(pieces, range(at, at + len(size)), strict=True))

    def _cut(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Pieces of the texts that can be encoded one by one, and where each text's begin."""
        if self.by_word:
            marked = pc.replace_substring(column, " ", "\x00")
            marked = pc.replace_substring(marked, "\n", "\x00")
            marked = pc.replace_substring_regex(marked, _WORD_END, "\\1\x00\\2\\3")
            cut = pc.split_pattern(marked, "\x00")
            pieces = cut.flatten()
            return (pc.if_else(pc.string_is_ascii(pieces), pc.ascii_lower(pieces), pieces),
                    cut.offsets)
        whole = pc.match_substring_regex(column, _NEAR_BLANKS)
        marked = pc.if_else(whole, column, pc.replace_substring(column, " ", "\x00 "))
        cut = pc.split_pattern(marked, "\x00")
        return cut.flatten(), cut.offsets

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts, and where each text's ids begin (nulls are empty)."""
        column = column.fill_null("").cast(pa.large_string())
        # The names of special tokens, and the mark for cuts, are left to the tokenizer itself.
        if any(pc.any(pc.match_substring(column, name, ignore_case=name != "\x00")).as_py()
               for name in (*self.special, "\x00")):
            ids, size = self._ids(column.to_pylist())
            return ids, np.concatenate([[0], np.cumsum(size)])
        if self.ranked:
            found = [self.ranked.encode_to_numpy(t, disallowed_special=()) for t in column.to_pylist()]
            return (np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.uint32),
                    np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]))
        cut, offsets = self._cut(column)
        coded = cut.dictionary_encode()
        pieces = np.asarray(coded.dictionary).tolist()
        if len(self.known) + len(pieces) > REMEMBERED or self.used > 16 * REMEMBERED:
            self._forget()
        known = self.known
        new = [p for p in pieces if p not in known]
        if new:
            self._learn(new)
        place = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
        use = place[coded.indices.to_numpy()]
        begin = self.ends[use]
        size = self.ends[use + 1] - begin
        before = np.concatenate([[0], np.cumsum(size)])
        flat = self.ids[np.arange(before[-1]) + np.repeat(begin - before[:-1], size)]
        return flat, before[offsets.to_numpy()]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
