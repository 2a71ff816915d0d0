"""Tokenize documents and split the token ids into pieces no longer than a training sequence.

Ids are stored as binary values of little-endian uint32, the format that data loaders read.
"""

import os
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sequence,
    substring,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from notesift.llm.corpus import text_or_empty
from notesift.llm.words import binary_array, binary_buffers, iter_word_blocks

ID_BYTES = 4

_ID_DTYPE = "<u4"
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 200


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column, tokenizer_path: str, word_by_word: bool = False) -> Column:
    """Encode a non-null text as token ids, without adding special tokens.

    The tokenizer file is read on the driver and serialized with the tasks. With `word_by_word`,
    each task encodes every distinct word only once. This requires a case-insensitive BPE that uses
    an end-of-word suffix, drops whitespace and splits letters from punctuation.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = (
            _CachingWordEncoder(tokenizer)
            if word_by_word
            else partial(_encode_texts, tokenizer)
        )
        return (encoder(texts).cast(pa.binary()) for texts in batches)

    return encode(make_valid_utf8(text))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id` and return (doc_id, piece, start, length, token_ids).

    Only documents with more than `max_tokens` ids are split, into full pieces and a remainder. A
    null or empty text yields just `end_id`. Every row produces its own pieces, including duplicate
    rows and rows with a null id.
    """
    ids = concat(
        token_ids(text_or_empty(), tokenizer_path, word_by_word),
        lit(end_id.to_bytes(ID_BYTES, "little")),
    )
    last_index = (octet_length("ids") / ID_BYTES).cast("long") - 1
    starts = posexplode(sequence(lit(0), last_index, lit(max_tokens))).alias(
        "piece", "start"
    )
    first_byte = (col("start") * ID_BYTES + 1).cast("int")
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select("doc_id", "ids", starts)
        .select(
            "doc_id",
            "piece",
            "start",
            least(last_index + 1 - col("start"), lit(max_tokens)).alias("length"),
            substring("ids", first_byte, max_tokens * ID_BYTES).alias("token_ids"),
        )
    )


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, _ID_DTYPE
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids = [_encode(tokenizer, text.as_py()).tobytes() for text in texts]
    return pa.array(ids, pa.large_binary())


class _CachingWordEncoder:
    """Encodes batches of texts using a bounded cache of token ids per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # Words of a-z can skip normalization and pre-tokenization, which are half the encoding cost.
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = CharDelimiterSplit(" ")
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, token_id in tokenizer.get_vocab().items():
            self._ends_word[token_id] = token.endswith(
                tokenizer.model.end_of_word_suffix
            )
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        blocks = [
            (block.vocabulary, block.ids, block.bounds)
            for block in iter_word_blocks(texts)
        ]
        parts = pa.concat_arrays(
            [_split_trailing_punctuation(vocabulary) for vocabulary, *_ in blocks]
        )
        ids, offsets = binary_buffers(self._look_up(parts))
        ids_by_word = binary_array(ids, offsets[::2].copy())
        encoded = []
        for vocabulary, word_indices, bounds in blocks:
            ids, offsets = binary_buffers(ids_by_word.take(word_indices))
            encoded.append(binary_array(ids, offsets[bounds]))
            ids_by_word = ids_by_word[len(vocabulary) :]
        return pa.concat_arrays(encoded)

    def _look_up(self, words: pa.Array) -> pa.Array:
        indexed = pa.concat_arrays([self._known, words]).dictionary_encode()
        uncached = indexed.dictionary[len(self._known) :].view(pa.large_string())
        order = np.lexsort([pc.ascii_is_alpha(uncached), pc.utf8_is_alpha(uncached)])
        batches = (
            order[i : i + _WORDS_PER_CALL]
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode_words, map(uncached.take, batches)), pa.large_binary()
        )
        all_ids = pa.concat_arrays(
            [self._known_ids, *new_ids.take(np.argsort(order)).chunks]
        )
        ids_by_word = all_ids.take(indexed.indices[len(self._known) :])
        self._known = indexed.dictionary[:_WORD_CACHE_SIZE]
        self._known_ids = all_ids[:_WORD_CACHE_SIZE]
        return ids_by_word

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, in one call if all are alphabetic, as end-of-word tokens delimit them."""
        if pc.all(pc.utf8_is_alpha(words)).as_py():
            text = " ".join(words.to_numpy(zero_copy_only=False))
            ids = _encode(self._model_only if text.isascii() else self._tokenizer, text)
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(words):
                return binary_array(ids, ID_BYTES * np.append(0, word_ends))
        return _encode_texts(self._tokenizer, words)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two values: its letters and its trailing punctuation.

    A word that cannot be split yields itself and an empty value. Values consisting only of ASCII
    letters are lowercased.
    """
    stems = pc.ascii_rtrim(words.view(pa.large_string()), string.punctuation)
    # A non-ASCII last letter such as 'İ' may lowercase to end in a combining mark, which
    # would merge with the punctuation.
    can_split = pc.and_(
        pc.utf8_is_alpha(stems), pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    )
    lengths = pc.if_else(can_split, pc.binary_length(stems), pc.binary_length(words))
    data, offsets = binary_buffers(words)
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += lengths.to_numpy()
    parts = binary_array(data, part_offsets).view(pa.large_string())
    return pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts).view(
        words.type
    )
