"""A BPE tokenizer wrapper and a lookup table of a corpus's distinct encoded words.

BPE never merges across pre-token boundaries, so text can be split at those boundaries and each
distinct part encoded once for the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    split,
    when,
)
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from settlebook.llm.runtime import prepare, slices, checkpoint_to_storage

# Limits on word count and word length that keep the broadcast to tens of megabytes.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 32

# Byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace classes.
_BYTE_LEVEL_SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_ASCII_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")


class Vocabulary:
    """A BPE tokenizer that is either byte-level or discards whitespace between words.

    Encoding adds no BOS/EOS tokens and applies no truncation or padding. Special token strings in
    the text are encoded as the corresponding special tokens.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        self.byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        )
        self._decoder = (config["decoder"] or {}).get("type")
        self._specials = [token["content"] for token in config["added_tokens"]]
        has_context_dependent_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
        if (
            model["type"] != "BPE"
            or model.get("dropout")
            or has_context_dependent_tokens
        ):
            raise ValueError(
                "only BPE without dropout and with plain added tokens is supported"
            )
        if not (self.byte_level or self._drops_spaces()):
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a `tokenizers` JSON file from `folder`, which defaults to $TOKENIZER_DIR."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @property
    def id_type(self) -> np.dtype:
        """The smaller of uint16 and uint32 that fits all token ids with its max value unused."""
        return np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 0xFFFF else "<u4"
        )

    def encode(self, words: list[str]) -> list[list[int]]:
        """Encode each word independently and return its token ids."""
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def words(self, text: Column) -> Column:
        """Split text at whitespace into parts whose concatenated token ids equal the text's."""
        if self.byte_level:
            return regexp_extract_all(text, lit(r"(?U)\s*+\S++|\s++"), 0)
        return split(text, r"[\x20\x09-\x0D]+")

    def pre_tokens(self, text: str) -> list[str]:
        """Split text using the byte-level pre-tokenizer rules, or on whitespace otherwise."""
        if not self.byte_level:
            return _ASCII_WORD.findall(text)
        # Character classes limited to the Basic Multilingual Plane match several times faster.
        pattern = _compile_byte_level_pattern(
            0x110000 if _NON_BMP_CHAR.search(text) else 0x10000
        )
        special_tokens = sorted(
            (s for s in self._specials if s in text), key=len, reverse=True
        )
        if not special_tokens:
            return pattern.findall(text)
        parts = re.split(f"({'|'.join(map(re.escape, special_tokens))})", text)
        return [
            t
            for part in parts
            for t in ([part] if part in special_tokens else pattern.findall(part))
        ]

    def pieces(self) -> tuple[dict[int, bytes], bytes]:
        """Return the decoded bytes for each token id and the separator between decoded tokens."""
        id_to_token = {id_: token for token, id_ in self._tokenizer.get_vocab().items()}
        if self._decoder is None:
            return {id_: token.encode() for id_, token in id_to_token.items()}, b" "
        if self._decoder != "ByteLevel":
            raise ValueError(f"the decoder {self._decoder} is not supported")
        # Printable bytes map to themselves; the rest map, in order, to code points from U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
        ]
        char_to_byte = {chr(byte): byte for byte in printable}
        char_to_byte |= {
            chr(256 + n): b
            for n, b in enumerate(sorted(set(range(256)) - set(printable)))
        }
        return {
            id_: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for id_, token in id_to_token.items()
        }, b""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self.definition)

    def _drops_spaces(self) -> bool:
        text_ids, *per_word_ids = self.encode([" a, \t\n\v\f\r1b c ", "a,", "1b", "c"])
        return text_ids == sum(per_word_ids, [])


@dataclass(frozen=True)
class WordTable:
    """A (word, value) lookup table of a corpus's distinct words, split by frequency.

    `common` holds the most frequent words, which would be hot keys in a join, and is small enough
    to broadcast. `rare` holds the remaining words and grows with the corpus.
    """

    common: DataFrame
    rare: DataFrame

    @classmethod
    def of(
        cls,
        words_df: DataFrame,
        vocabulary: Vocabulary,
        value_fn: Callable[[list[list[int]]], pa.Array],
        value_type: str,
        common_words: int = MAX_COMMON_WORDS,
    ) -> WordTable:
        """Encode each distinct `word` once and store the result of `value_fn` on its token ids."""
        prepare(words_df.sparkSession)
        broadcast_vocab = words_df.sparkSession.sparkContext.broadcast(vocabulary)

        @arrow_udf(value_type)
        def compute_values(batch: pa.Array) -> pa.Array:
            encoded = (
                broadcast_vocab.value.encode(batch[row_slice].to_pylist())
                for row_slice in slices(batch)
            )
            return pa.concat_arrays([value_fn(ids) for ids in encoded])

        # Eight frequency tiers per doubling of the count: at most a few hundred for any corpus.
        tier = when(
            octet_length("word") <= MAX_COMMON_WORD_BYTES, floor(8 * log2("count"))
        )
        lookup_df = words_df.groupBy("word").count()
        lookup_df = lookup_df.select(
            "word",
            compute_values("word").alias("value"),
            tier.otherwise(-1).alias("tier"),
        )
        lookup_df = checkpoint_to_storage(lookup_df, "words")

        min_common_tier = 1 << 30
        remaining_capacity = common_words
        for tier, count in sorted(
            lookup_df.groupBy("tier").count().collect(), reverse=True
        ):
            remaining_capacity -= count
            if remaining_capacity < 0 or tier < 0:
                break
            min_common_tier = tier
        is_common = col("tier") >= min_common_tier
        return cls(
            lookup_df.filter(is_common).drop("tier"),
            lookup_df.filter(~is_common).drop("tier"),
        )


@cache
def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark gives every task one core, so the tokenizer must not start threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _compile_byte_level_pattern(code_points: int) -> re.Pattern:
    """Compile the split regex using the tokenizer's Unicode tables rather than Python's."""
    all_chars = "".join(chr(n) for n in range(code_points) if not 0xD800 <= n < 0xE000)

    def build_char_class(pattern: str) -> str:
        runs = Split(Regex(f"{pattern}+"), "removed", invert=True).pre_tokenize_str(
            all_chars
        )
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)

    char_classes = {
        "L": build_char_class(r"\p{L}"),
        "N": build_char_class(r"\p{N}"),
        "S": build_char_class(r"\s"),
    }
    return re.compile(_BYTE_LEVEL_SPLIT_PATTERN.format(**char_classes))
