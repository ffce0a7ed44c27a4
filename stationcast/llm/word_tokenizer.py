"""Batch encoding of individual words with the `tokenizers` library."""

from __future__ import annotations

import re

from tokenizers import Tokenizer

_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_LETTERS = "".join(re.findall(_LETTER, "".join(map(chr, range(ord("я") + 1)))))
_PLAIN_CHUNK = re.compile(rf" ?{_LETTER}+(?:[.,]?\n{_LETTER}+)*[.,]?")
_PLAIN_PIECE = re.compile(rf" ?{_LETTER}+|[.,\n]")
_PROBE_TEXTS = (f" {_LETTERS}{_LETTERS[::-1]}.\nAb,\ncD\ne,", "A.")


class WordTokenizer:
    """A tokenizer wrapper that returns the same ids as the library, without adding special tokens.

    On short texts, normalization and pre-tokenization, which track offsets, take five times longer
    than the BPE itself. For plain words, a fast path replaces those steps with a character lookup
    table. The table is derived from the tokenizer and only used if both agree on the probe texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = "".join(self._pieces("a"))
        self._table = {
            ord(character): "".join(self._pieces(f"{character}a")).removesuffix(suffix)
            for character in f"{_LETTERS} .,\n"
        }
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        has_plain_added_token = any(
            set(map(ord, content)) <= self._table.keys() for content in added_tokens
        )
        probes_match = all(
            self._plain_pieces(probe) == self._pieces(probe) for probe in _PROBE_TEXTS
        )
        self.has_shortcut = probes_match and not has_plain_added_token

    def encode(self, chunks: list[bytes]) -> list[list[int]]:
        """Return the token ids for each chunk."""
        encoded = []
        tokenize = self._tokenizer.model.tokenize
        for chunk in chunks:
            text = chunk.decode(errors="replace")
            if self.has_shortcut and _PLAIN_CHUNK.fullmatch(text):
                ids = [
                    token.id
                    for piece in self._plain_pieces(text)
                    for token in tokenize(piece)
                ]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            encoded.append(ids)
        return encoded

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _plain_pieces(self, text: str) -> list[str]:
        translated = [
            piece.translate(self._table) for piece in _PLAIN_PIECE.findall(text)
        ]
        return list(filter(None, translated))
