"""A BPE tokenizer with end-of-word suffixes, implemented as a character-level state machine."""

from __future__ import annotations

import functools
import json
import math
import re
import unicodedata

from tokenizers import Tokenizer, normalizers

# Contractions that supported tokenizers split off, and their normalizer and pre-tokenizer steps.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZER_STEPS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# Classes of characters and partial words. A state is a class followed by the pending bytes.
SPACE, LETTERS, NUMBER, SIGNS, QUOTE = "_LNSQ"
# First code point used as a special-token placeholder. Decoded text never has lone surrogates.
FIRST_MARKER = 0xD800


def is_word_bpe(tokenizer_json: str) -> bool:
    """Return whether :class:`WordBpe` supports the given tokenizer definition."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    steps = steps + (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        len(steps) == len(NORMALIZER_STEPS)
        and all(
            expected.items() <= step.items()
            for expected, step in zip(NORMALIZER_STEPS, steps)
        )
        and bool(model.get("type") == "BPE" and model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[name] for token in spec["added_tokens"] for name in token_options
        )
        and not any(
            re.search(r"\s", token["content"]) for token in spec["added_tokens"]
        )
    )


class WordBpe:
    """Lowercasing, pre-tokenization and BPE merges as one deterministic transition function.

    A state stores the suffix of the current word whose tokenization could still change with later
    input. Tokens are emitted as soon as they are the same for every possible continuation.
    """

    def __init__(self, tokenizer_json: str) -> None:
        if not is_word_bpe(tokenizer_json):
            raise ValueError(
                "Only lower-casing BPE tokenizers with word ends can be compiled."
            )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer.to_str())
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = spec["model"]["end_of_word_suffix"]
        self._ranks = {
            tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])
        }
        self._ids = spec["model"]["vocab"]
        tokens = {token.removesuffix(self._word_end) for token in self._ids}
        self._token_starts = {
            token[: n + 1] for token in tokens for n in range(len(token))
        }
        special_tokens = sorted(
            spec["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._markers = {
            token["content"]: chr(i)
            for i, token in enumerate(special_tokens, FIRST_MARKER)
        }
        self._special_ids = {
            self._markers[token["content"]]: token["id"] for token in special_tokens
        }
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, self._markers)) or '(?!)'})"
        )
        self._cuts = functools.lru_cache(2**16)(self._merge)
        self._read = functools.lru_cache(2**16)(self._classify)

    def prepare(self, text: str) -> str:
        """NFC-normalize ``text`` and replace each special token with its placeholder character."""
        to_nfc = normalizers.NFC().normalize_str
        parts = self._specials.split(text)
        parts[::2] = (
            p if unicodedata.is_normalized("NFC", p) else to_nfc(p) for p in parts[::2]
        )
        parts[1::2] = map(self._markers.get, parts[1::2])
        return "".join(parts)

    def _classify(self, char: str) -> list[tuple[str, str]]:
        """Return the class and byte-level encoding of each character in the lowercased ``char``.

        Uses the tokenizer's own Unicode tables, since Python's may be from a different version.
        """
        split = self._splitter.pre_tokenize_str

        def classify_char(lowered: str) -> tuple[str, str]:
            if not split(lowered):
                return SPACE, ""
            is_letter = len(split("a" + lowered)) == 1
            forms_run = len(split(2 * lowered)) == 1
            char_class = LETTERS if is_letter else SIGNS if forms_run else NUMBER
            return char_class, split(lowered)[0][0]

        return list(map(classify_char, normalizers.Lowercase().normalize_str(char)))

    def _merge(self, word: str, suffix: str) -> int:
        """Apply BPE merges to ``word`` and return a bitmask of the token end offsets."""
        if not word:
            return 0
        parts = [*word[:-1], word[-1] + suffix]
        ends = list(range(1, len(word) + 1))
        while ranks := [
            self._ranks.get(pair, math.inf) for pair in zip(parts, parts[1:])
        ]:
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ends[i]
        return sum(1 << end for end in ends)

    def _tokens(self, word: str, boundary_mask: int, suffix: str = "") -> list[int]:
        ends = [
            end for end in range(boundary_mask.bit_length()) if boundary_mask >> end & 1
        ]
        tokens = [word[start:end] for start, end in zip([0, *ends], ends)]
        if tokens:
            tokens[-1] += suffix
        return [self._ids[token] for token in tokens]

    def _finish(self, word: str) -> list[int]:
        return (
            self._tokens(word, self._cuts(word, self._word_end), self._word_end)
            if word
            else []
        )

    def _settle(self, word_class: str, word: str) -> tuple[str, list[int]]:
        """Emit the leading tokens of a partial word that later input cannot change.

        The token covering the last byte must start at an offset where the rest of ``word`` is a
        prefix of some token, and the text before a token is merged independently of what follows.
        """
        stable_mask = -1
        for start in range(len(word)):
            if stable_mask and word[start:] in self._token_starts:
                stable_mask &= self._cuts(word[:start], "")
        return word_class + word[max(0, stable_mask.bit_length() - 1) :], self._tokens(
            word, stable_mask
        )

    def _advance(
        self, state: str, char_class: str, char_bytes: str
    ) -> tuple[str, list[int]]:
        word_class = state[0]
        word = state[1:]
        emitted = []
        if word_class == QUOTE:
            candidate = word + char_bytes
            if candidate in CONTRACTIONS:
                return SPACE, self._finish(candidate)
            if char_bytes and any(
                contraction.startswith(candidate) for contraction in CONTRACTIONS
            ):
                return QUOTE + candidate, []
            if word == "'":
                word_class = SIGNS
            else:
                word_class = LETTERS
                word = word[1:]
                emitted = self._finish("'")
        if char_class != word_class:
            word, emitted = "", emitted + self._finish(word)
        if char_class in (SPACE, NUMBER):
            return SPACE, emitted + self._finish(char_bytes)
        if char_bytes == "'" and not word:
            return QUOTE + char_bytes, emitted
        state, stable_ids = self._settle(char_class, word + char_bytes)
        return state, emitted + stable_ids

    def step(self, state: str, char: str) -> tuple[str, list[int]]:
        """Consume ``char`` and return the next state and the emitted token ids."""
        if char in self._special_ids:
            return SPACE, [*self._advance(state, SPACE, "")[1], self._special_ids[char]]
        emitted = []
        for char_class, char_bytes in self._read(char):
            state, token_ids = self._advance(state, char_class, char_bytes)
            emitted += token_ids
        return state, emitted
