"""Token ids of BPE vocabularies that mark the ends of words, lower-case texts and drop white space."""

from __future__ import annotations

import unicodedata
from array import array
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

from loanlens.llm.packing import printed_bytes

#: What such vocabularies take as words besides runs of letters, and how they mark a word's last token.
OTHER_WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"


class WordEndIds:
    """Encodes texts some four times as fast as the tokenizer file's own library.

    Every word gets a closing NUL, which takes the part of the word-end mark: the
    vocabulary then is a plain byte-level one.  Texts that hold control characters used as
    separators or the string of a special token go through the library itself.
    """

    def __init__(self, tokenizer_file: str):
        self.exact = Tokenizer.from_file(tokenizer_file)
        byte_of = printed_bytes()
        ranks = {}
        for token, i in self.exact.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix(WORD_END)
            if set(stem) <= byte_of.keys():
                ranks[bytes(byte_of[c] for c in stem) + b"\0" * (stem != token)] = i
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        special = [token.content for token in self.exact.get_added_tokens_decoder().values()]
        self.rare = regex.compile("|".join([r"[\x00\x1C-\x1F]", *map(regex.escape, special)]))

    def encode(self, text: str) -> array:
        if self.rare.search(text):
            return array("I", self.exact.encode(text, add_special_tokens=False).ids)
        # A capital sigma becomes the same small letter everywhere, also at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = OTHER_WORDS.sub(r" \g<0> ", text).split()
        return array("I", self.words.encode_ordinary("\0".join(words) + "\0") if words else [])


@lru_cache(maxsize=2)
def word_end_ids(tokenizer_file: str) -> WordEndIds:
    """One encoder per Python worker, which keeps it from task to task."""
    return WordEndIds(tokenizer_file)
