"""Token ids of whole texts, as a tokenizer file's own library gives them.

The library is exact but slow on text with many rare words. Nearly all text can
instead go through tiktoken's merge routine with the merge ranks of the same
file. Text that the quick way does not cover (special strings, very long white
space, and for lower-casing tokenizers lines beyond Latin-1) goes to the library
itself.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

GPT2_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Lower-case Latin-1 members of the classes that word patterns name, all inside brackets.
LATIN = {r"\p{L}": "a-zªµºß-öø-ÿ", r"\p{N}": "0-9²³¹¼-¾", r"\s": "\t-\r \x85\xa0"}
LONG_SPACE = 10_000  # characters; tiktoken's pattern backtracks over white space and fails on far longer runs
WORD_END = "\0"  # stands for the tokenizer's end-of-word mark; text that holds it goes to the library


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's JSON, from ``folder`` or else the folder that TOKENIZER_DIR names.

    Jobs send this text along with their tasks, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, with or without end-of-word marks.

    No special tokens are added, nothing is truncated or padded, and special
    strings inside a text are read as the library reads them by default.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(tokenizer_json)
        self.special = [token["content"] for token in spec.get("added_tokens") or []]
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _byte_alphabet()

        def as_bytes(token: str) -> bytes:
            ends = bool(suffix) and token.endswith(suffix)
            token = token[:-len(suffix)] if ends else token
            return bytes(alphabet[c] for c in token) + (WORD_END.encode() if ends else b"")

        # A merge's rank is its place in the file; a byte that ends a word joins its mark before all merges.
        order = [*alphabet, *([c + suffix for c in alphabet] if suffix else [])]
        order += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ranks: dict[bytes, int] = {}
        ids = []
        for token in order:
            if (key := as_bytes(token)) not in ranks:
                ranks[key] = len(ranks)
                ids.append(model["vocab"].get(token, 0))
        self.ids = np.array(ids, "<u4")
        self.words = None
        if suffix:
            words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            for name, characters in LATIN.items():
                words = words.replace(name, characters)
            self.words = re.compile(words)
        pattern = f"[^{WORD_END}]*{WORD_END}" if suffix else GPT2_PATTERN
        self.merges = tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _plain(self, text: str) -> bool:
        return not any(token in text for token in self.special) and not (self.words is None and _has_long_space(text))

    def _ranks(self, text: str) -> np.ndarray:
        if self.words is not None:
            text = "".join([word + WORD_END for word in self.words.findall(text.lower())])
        return self.merges.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids, unsigned 32-bit and little-endian."""
        if self._plain(text):
            if self.words is None or _is_latin(text):
                return self.ids[self._ranks(text)]
            # White space never counts for these tokenizers, so lines can be encoded apart.
            return np.concatenate([
                self.ids[self._ranks(line)] if _is_latin(line) else self._by_library(line)
                for line in text.split("\n")
            ])
        return self._by_library(text)

    def _by_library(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")


def _has_long_space(text: str) -> bool:
    return len(text) > LONG_SPACE and any(run.end() - run.start() > LONG_SPACE for run in re.finditer(r"\s+", text))


def _is_latin(text: str) -> bool:
    """Whether Python and the library surely agree on letters, digits and lower case."""
    if WORD_END in text:
        return False
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for each tokenizer and Python worker."""
    return TextEncoder(tokenizer_json)
