"""Encode a stream of texts as token ids, caching the tokenizer's output for each distinct word."""

from __future__ import annotations

import codecs
import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptrail.llm.text_arrays import SPACE, TextArray, mix64, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
LINE_FEED = 0x0A
# An optional space, then Latin, Greek or Cyrillic letters. ByteLevel never splits such a word.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-ҁ]+$"
WORDS_PER_CALL = 128
CACHE_SLOTS = 1 << 22
MAX_CACHE_BYTES = 1 << 25


def supports_word_caching(definition: str) -> bool:
    """Return whether a tokenizer preserves every byte and encodes each word independently."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )


def _encode_strings(tokenizer: Tokenizer, strings: list[str]) -> TextArray:
    """Return each string's token ids as bytes, holding one encoding at a time to save memory."""
    encode = tokenizer.encode_batch_fast
    ids = [encode([string], add_special_tokens=False)[0].ids for string in strings]
    offsets = (
        lengths_to_offsets(np.fromiter(map(len, ids), np.int64)) * ID_TYPE.itemsize
    )
    return TextArray(
        np.fromiter(chain.from_iterable(ids), ID_TYPE).view(np.uint8), offsets
    )


def _to_string_array(texts: TextArray) -> pa.Array:
    return texts.to_arrow().view(pa.large_string())


class Encoder:
    """Encodes texts as token ids, each stored as a little-endian uint32."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: TextArray) -> TextArray:
        return _encode_strings(self.tokenizer, _to_string_array(texts).to_pylist())


def _find_word_boundaries(texts: TextArray) -> np.ndarray:
    """Return positions where the ByteLevel pre-tokenizer splits regardless of the wider context.

    Only ASCII and two-byte letters are recognized as non-whitespace, so other text is split less.
    """
    data = np.pad(texts.data, (2, 1))
    is_visible = (data > SPACE) & (data < 0x7F)
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_line_feed = data == LINE_FEED
    is_boundary = (is_visible[1:-1] | is_lead_byte[:-2]) & (
        (data[2:] == SPACE) | is_line_feed[2:]
    )
    # Characters with lead byte 0xC3 are letters, except for the multiplication and division signs.
    after_accented = (data[:-2] == 0xC3) & (data[1:-1] | 0x20 != 0xB7)
    is_boundary |= (is_letter[1:-1] | after_accented) & is_visible[2:] & ~is_letter[2:]
    is_boundary |= (
        is_visible[:-2] & is_line_feed[1:-1] & (is_visible[2:] | is_lead_byte[2:])
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _cache_slots(words: TextArray) -> np.ndarray:
    """Hash each word to a cache slot using its length and its first and last eight bytes."""
    padded = np.pad(words.data, 8)
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = words.lengths.view(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    prefix = windows[words.offsets[:-1] + 8] << excess_bits
    suffix = windows[words.offsets[1:]] >> excess_bits
    return mix64(mix64(prefix) + suffix + lengths).view(np.int64) & CACHE_SLOTS - 1


class _TextBuffer:
    """An append-only text buffer with amortized growth. Index 0 holds the empty text."""

    def __init__(self) -> None:
        self.data = np.zeros(0, np.uint8)
        self.offsets = np.zeros(2, np.int64)
        self.count = 1

    def add(self, texts: TextArray) -> None:
        new_offsets = self.offsets[self.count] + texts.offsets
        if new_offsets[-1] > len(self.data):
            self.data = np.pad(self.data, (0, new_offsets[-1]))
        if self.count + len(new_offsets) > len(self.offsets):
            self.offsets = np.pad(self.offsets, (0, self.count + len(new_offsets)))
        self.data[new_offsets[0] : new_offsets[-1]] = texts.data
        self.offsets[self.count : self.count + len(new_offsets)] = new_offsets
        self.count += len(texts)

    def take(self, indices: np.ndarray) -> pa.Array:
        return (
            TextArray(self.data, self.offsets[: self.count + 1])
            .to_arrow()
            .take(indices)
        )


class CachingWordEncoder(Encoder):
    """Produces the same ids as ``Encoder`` several times faster, if ``supports_word_caching``."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added_tokens = "|".join(re.escape(token.content) for token in added_tokens)
        self.model_only = Tokenizer(self.tokenizer.model)
        # The model maps visible Latin-1 bytes to themselves and the rest to U+0100 and up.
        remapped = [
            code for code in range(256) if code == SPACE or not chr(code).isprintable()
        ]
        code_points = (
            256 + remapped.index(code) if code in remapped else code
            for code in range(256)
        )
        self.alphabet = "".join(map(chr, code_points))
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.numbers = (
            _TextBuffer(),
            _TextBuffer(),
            np.zeros(CACHE_SLOTS, np.int32),
        )

    def _encode_plain(self, words: TextArray) -> TextArray:
        """Encode plain words in concatenated batches, then split the ids by token byte length."""
        needs_separator = words.data[words.offsets[:-1]] != SPACE
        data = np.insert(words.data, words.offsets[:-1][needs_separator], LINE_FEED)
        starts = (words.offsets + lengths_to_offsets(needs_separator))[:-1]
        batches = np.split(data, starts[WORDS_PER_CALL::WORDS_PER_CALL])
        strings = [
            codecs.charmap_decode(batch, "strict", self.alphabet)[0]
            for batch in batches
        ]
        ids = _encode_strings(self.model_only, strings).data

        boundaries = np.append(
            np.column_stack([starts, starts + needs_separator]), len(data)
        )
        token_offsets = lengths_to_offsets(self.token_bytes[ids.view(ID_TYPE)])
        split_indices = np.searchsorted(token_offsets, boundaries)
        if not np.array_equal(
            token_offsets.take(split_indices, mode="clip"), boundaries
        ):
            # This vocabulary has tokens that span word boundaries, so encode each word separately.
            return super().encode(words)
        return TextArray.of(
            TextArray(ids, split_indices * ID_TYPE.itemsize).to_arrow()[1::2]
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize and cache distinct words, and return their indices in the cache."""
        is_plain = np.asarray(
            pc.match_substring_regex(words.view(pa.large_string()), PLAIN_WORD_PATTERN)
        )
        indices = np.zeros(len(words), np.int32)
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, super().encode),
        ):
            new_words = TextArray.of(words.filter(mask))
            indices[mask] = self.numbers[_cache_slots(new_words)] = (
                self.words.count + np.arange(len(new_words))
            )
            self.words.add(new_words)
            self.ids.add(encode(new_words))
        return indices

    def _encode_by_words(self, texts: TextArray) -> TextArray:
        if len(self.words.data) > MAX_CACHE_BYTES:
            self._forget()
        words = TextArray(texts.data, _find_word_boundaries(texts))
        indices = self.numbers[_cache_slots(words)]
        arrow_words = words.to_arrow()
        is_miss = pc.not_equal(self.words.take(indices), arrow_words)
        misses = arrow_words.filter(is_miss).dictionary_encode()
        indices[np.asarray(is_miss)] = self._learn(misses.dictionary)[
            misses.indices.to_numpy()
        ]
        ids = TextArray.of(self.ids.take(indices))
        return TextArray(
            ids.data, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def encode(self, texts: TextArray) -> TextArray:
        # The rare texts that contain a special token bypass the cache and are tokenized whole.
        has_special = pc.match_substring_regex(
            _to_string_array(texts), self.added_tokens
        )
        if not (self.added_tokens and has_special.true_count):
            return self._encode_by_words(texts)
        regular_ids = self._encode_by_words(
            TextArray.of(pc.if_else(has_special, None, texts.to_arrow()))
        )
        special_ids = super().encode(TextArray.of(texts.to_arrow().filter(has_special)))
        return TextArray.of(
            pc.replace_with_mask(
                regular_ids.to_arrow(), has_special, special_ids.to_arrow()
            )
        )
