"""Encode and decode text using a byte-level BPE file from the tokenizers library.

Token ids are computed by ``prefix_merges``. No shuffle is needed: the file is broadcast, and each
worker encodes each distinct word once per block of texts. Worker state does not grow with input.
"""

import json
import os
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelyard.errors import TooLargeError, check_model
from modelyard.llm.prefix_merges import PrefixEncoder
from modelyard.llm.texts import list_array, map_texts, split_words, utf8_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_TOKENIZER_BYTES = 64 * 2**20
BLOCK_BYTES = 4 * 2**20

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
    enumerate(_UNPRINTABLE, 0x100)
)

# Settings for tokenizers with an end-of-word suffix, which lowercase text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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

# All Unicode versions agree on Latin text, so it can be pre-tokenized in bulk. Other words use the
# tokenizer's own normalizer and pre-tokenizer, whose Unicode version may differ from Python's.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{24F}]"
_PRE_TOKEN_OR_NEWLINE = regex.compile(f"({_WORD_PATTERN})|\n")


def encode_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    *,
    text: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Tokenize each text without truncation into the ``output`` column, replacing it if present.

    No special tokens are added, but any that appear in the text are encoded as their ids. Null or
    empty text yields no ids. All rows are kept, including duplicates. See ``read_tokenizer`` for
    how ``tokenizer`` is resolved.
    """
    shared = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        return get_worker_encoder(shared).encode(texts)

    ids = map_texts(encode, "array<int>", text, block_bytes=BLOCK_BYTES)
    return documents.withColumn(output, ids)


def decode(ids: Column | str, tokenizer: str | None = None) -> Column:
    """Decode an array of token ids, keeping special tokens and skipping unknown ids.

    Null input returns null. A tokenizer with a byte-level decoder restores the original text. One
    without a decoder returns the raw vocabulary tokens joined by spaces.
    """
    config = json.loads(read_tokenizer(tokenizer))
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    added_tokens = {token["id"]: token["content"] for token in config["added_tokens"]}
    if config["decoder"] is None:
        return F.array_join(_lookup_tokens(ids, id_to_token | added_tokens), " ")
    check_model(
        config["decoder"]["type"] == "ByteLevel", "only byte-level decoders are known"
    )
    id_to_hex = {
        token_id: _token_to_bytes(token).hex()
        for token_id, token in id_to_token.items()
    }
    id_to_hex |= {
        token_id: token.encode().hex() for token_id, token in added_tokens.items()
    }
    return F.make_valid_utf8(
        F.unhex(F.array_join(_lookup_tokens(ids, id_to_hex), "")).cast("string")
    )


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise TooLargeError(f"{file} has more than {MAX_TOKENIZER_BYTES:,} bytes")
    return file.read_text(encoding="utf-8")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate a tokenizer file and broadcast it for use by ``get_worker_encoder``."""
    content = read_tokenizer(path)
    _check_supported(json.loads(content))
    return spark.sparkContext.broadcast({"content": content})


class TextEncoder:
    """Encodes blocks of texts as lists of token ids."""

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        model = config["model"]
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        split_config = config | {
            "model": empty_model,
            "added_tokens": [],
            "post_processor": None,
        }
        self._splitter = Tokenizer.from_str(json.dumps(split_config))
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        alphabet = [
            chr(code) for code in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        inner_ids = [vocab[char] for char in alphabet]
        final_ids = [vocab[char + word_suffix] for char in alphabet]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merger = PrefixEncoder(
            {*inner_ids, *final_ids}, merges, max(vocab.values()) + 1
        )
        self._inner = np.array(inner_ids)
        self._final = np.array(final_ids)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._find_added = regex.compile(
            f"({longest_first})" if self._added else "(?!)"
        )
        self._word_by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(token.split() == [token] for token in self._added)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._word_by_word:
            return self._encode_each(texts)
        words = split_words(texts)
        fallback_mask = pc.match_substring_regex(words.vocabulary, _NON_LATIN_PATTERN)
        for token in self._added:
            fallback_mask = pc.or_(
                fallback_mask, pc.match_substring(words.vocabulary, token)
            )
        latin_ids = self._encode_latin(
            words.vocabulary.filter(pc.invert(fallback_mask))
        )
        ids = pa.concat_arrays(
            [latin_ids, self._encode_each(words.vocabulary.filter(fallback_mask))]
        )
        inverse_order = np.argsort(
            pc.sort_indices(fallback_mask).to_numpy(), kind="stable"
        )
        ids_by_word = ids.take(inverse_order[words.codes])
        return list_array(
            ids_by_word.offsets.to_numpy()[words.offsets], ids_by_word.values
        )

    def _encode_latin(self, words: pa.Array) -> pa.ListArray:
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""])
        pieces = _PRE_TOKEN_OR_NEWLINE.findall(
            unicodedata.normalize("NFC", lines).lower()
        )
        ids_by_piece = self._encode_pieces(pa.array(pieces, pa.string()))
        offsets = ids_by_piece.offsets.to_numpy()
        return list_array(
            np.append(0, offsets[1:][np.diff(offsets) == 0]), ids_by_piece.values
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        pieces, added_ids, text_offsets = [], {}, [0]
        for text in texts.to_pylist():
            for part in filter(None, self._find_added.split(text)):
                if part in self._added:
                    # A one-byte placeholder yields one id, later replaced by the added token's id.
                    added_ids[len(pieces)] = self._added[part]
                    pieces.append(b"?")
                else:
                    pieces += self._split(part)
            text_offsets.append(len(pieces))
        ids_by_piece = self._encode_pieces(pa.array(pieces, pa.binary()))
        offsets = ids_by_piece.offsets.to_numpy()
        ids = ids_by_piece.values.to_numpy().copy()
        ids[offsets[list(added_ids)]] = list(added_ids.values())
        return list_array(offsets[text_offsets], ids)

    def _split(self, text: str) -> list[bytes]:
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer is not None else text
        return [
            _token_to_bytes(piece)
            for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-tokenized piece. Only empty pieces yield no ids."""
        dict_array = pieces.dictionary_encode()
        content, offsets = utf8_bytes(dict_array.dictionary)
        symbols = self._inner[content]
        last_indices = offsets[offsets > 0] - 1
        symbols[last_indices] = self._final[content[last_indices]]
        return list_array(*self._merger.encode_many(symbols, offsets)).take(
            dict_array.indices
        )


def get_worker_encoder(shared: Broadcast) -> TextEncoder:
    """Return this worker's encoder, cached in the broadcast value so it is built once per job."""
    cache = shared.value
    if "encoder" not in cache:
        cache["encoder"] = TextEncoder(cache["content"])
    return cache["encoder"]


def _check_supported(config: dict) -> None:
    model = config["model"]
    is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
    check_model(
        model.get("type") == "BPE" and is_byte_level,
        "the tokenizer is no byte-level BPE",
    )
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        check_model(
            not model.get(option), f"the tokenizer's option {option} is not supported"
        )
    unsupported_token_options = ["single_word", "lstrip", "rstrip"]
    if config["normalizer"]:
        unsupported_token_options.append("normalized")
    for option in unsupported_token_options:
        is_used = any(token[option] for token in config["added_tokens"])
        check_model(
            not is_used, f"added tokens with the option {option} are not supported"
        )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _lookup_tokens(ids: Column | str, id_to_token: dict[int, str]) -> Column:
    """Map ids to tokens using a single JSON literal that Spark constant-folds into an array."""
    vocab_json = json.dumps(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
    )
    vocab_array = F.from_json(F.lit(vocab_json), "array<string>")
    return F.transform(ids, lambda token_id: F.get(vocab_array, token_id))
