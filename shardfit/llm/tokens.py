"""Encode whole texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shardfit.llm.arrays import WordBatch, to_list_array, sizes_to_offsets, span_indices

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Bytes of text per batch. Each batch needs a word cache lookup, so a few large batches are cheaper than many small.
ENCODING_BYTES = 1 << 22

_CACHE_BYTES = 32 << 20

# Pipeline config of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters, which normalization leaves unchanged apart from lowercasing.
_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"


@dataclass(frozen=True)
class Encoding:
    """Tokenizer file path and end-of-document token id. The default file is read from ``$TOKENIZER_DIR``."""

    path: str | None = None
    end_id: int = 2

    def encoder(self) -> Encoder:
        config_json = Path(
            self.path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        return (WordwiseEncoder if _is_wordwise(json.loads(config_json)) else Encoder)(
            config_json, self.end_id
        )


class Encoder:
    """Encodes texts without the tokenizer's own special tokens, and appends ``end_id`` to each."""

    def __init__(self, config_json: str, end_id: int):
        self.source = config_json
        self.end_id = end_id
        self.id_type = np.dtype(
            "<u2"
            if max(end_id, *self.tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @property
    def tokenizer(self) -> Tokenizer:
        if "_tokenizer" not in vars(self):
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self.source)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._tokenize(texts.cast(pa.large_binary()).to_pylist())

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[list[int]] = []
        for batch in batched((text.decode(errors="replace") for text in texts), 64):
            ids += [
                encoded.ids
                for encoded in self.tokenizer.encode_batch_fast(
                    list(batch), add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), self.id_type), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


class WordwiseEncoder(Encoder):
    """Caching encoder for tokenizers that encode words independently.

    Produces the same ids as :class:`Encoder`, but tokenizes each distinct word only once.
    """

    def __init__(self, config_json: str, end_id: int):
        super().__init__(config_json, end_id)
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self.known_words = pa.array([], pa.string())
        self.known_ids = to_list_array(np.zeros(0, self.id_type), np.zeros(1, np.int32))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts)
        # "Word," encodes to the same ids as "word" and ",", which are far more likely to be cache hits.
        is_simple = pc.match_substring_regex(
            words.vocabulary, f"^{_LETTERS_PATTERN}[.,]?$"
        )
        lowercased = pc.utf8_lower(words.vocabulary.filter(is_simple))
        normalized = pc.replace_substring(
            pc.replace_substring(lowercased, ".", " ."), ",", " ,"
        )
        parts = WordBatch.of(
            pc.replace_with_mask(words.vocabulary, is_simple, normalized).cast(
                pa.string()
            )
        )
        return _expand_word_token_ids(
            words, *_expand_word_token_ids(parts, *self._look_up(parts.vocabulary))
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        matches = pc.index_in(self.known_words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        is_alpha = pc.match_substring_regex(
            words.take(misses), f"^{_LETTERS_PATTERN}$"
        ).to_numpy(zero_copy_only=False)
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self.known_words
        ) + np.arange(len(misses))
        lookup = pa.concat_arrays(
            [
                self.known_ids,
                self._tokenize_letters(alpha_words),
                to_list_array(*Encoder._encode(self, other_words)),
            ]
        )
        if lookup.nbytes + self.known_words.nbytes + words.nbytes <= _CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, alpha_words, other_words]),
                lookup,
            )
        token_ids = lookup.take(indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()

    def _tokenize_letters(self, words: pa.Array) -> pa.ListArray:
        """Tokenize alphabetic words in batches; only a word's last token is end-of-word, so results split cleanly."""
        ids, _ = self._tokenize(
            [
                b" ".join(batch)
                for batch in batched(words.cast(pa.binary()).to_pylist(), 64)
            ]
        )
        return to_list_array(ids, np.append(0, np.flatnonzero(self.ends_word[ids]) + 1))


def _expand_word_token_ids(
    words: WordBatch, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the token ids of each vocabulary entry into the token ids of each text."""
    sizes = np.diff(offsets)[words.codes]
    return (
        ids[span_indices(offsets[words.codes], sizes)],
        sizes_to_offsets(sizes)[words.offsets],
    )


def _is_wordwise(config: dict) -> bool:
    return (
        (config.get("normalizer") or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
