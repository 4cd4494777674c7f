"""Token ids of single words, for tokenizers that join nothing across white space."""

from __future__ import annotations

from string import punctuation

from tokenizers import Tokenizer, pre_tokenizers


class ByteCharacters(dict):
    """For ``str.translate``: the characters that stand for a character's UTF-8 bytes in the vocabulary."""

    def __missing__(self, code: int) -> str:
        self[code] = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordTokenizer:
    """Encodes strings without white space as the tokenizer would within a text.

    ``model``: the JSON text of a byte-level BPE tokenizer that drops white space and
    splits letters from other characters. Words of letters alone go straight to its
    merges, which takes half the time."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.merge = self.tokenizer.model.tokenize
        self.characters = ByteCharacters()

    def read(self, word: str) -> tuple[tuple[str, ...], list[int]]:
        """Either other strings whose ids, joined, are those of ``word``, or its ids.

        Normalising takes longer than the merges, so ASCII words do without."""
        letters = word.rstrip(punctuation)
        if letters != word:
            return ((letters, word[len(letters):]), []) if letters.isalpha() else ((), self.encode(word))
        if not word.isalpha():
            return (), self.encode(word)
        plain = word.lower() if word.isascii() else self.normalize(word)
        if plain == word:
            return (), [t.id for t in self.merge(word if word.isascii() else word.translate(self.characters))]
        return ((plain,), []) if plain.isalpha() and (plain.isascii() or self.normalize(plain) == plain) else ((), self.encode(word))

    def encode(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids
