"""Encode text as token ids using a tokenizer file from the `tokenizers` library.

Words repeat throughout a corpus, and a BPE tokenizer encodes each one independently. Texts are
therefore split into pieces at the tokenizer's own boundaries, and each distinct piece is encoded
once. Pieces that are a single plain word go directly to the BPE model. The resulting ids are the
same as for the full text. Texts are left unsplit if the tokenizer is not known to use these boundaries.
"""

import codecs
import json
import os
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tapewick.llm.arrays import lengths_to_offsets, from_binary_array, to_binary_array

BATCH_BYTES = 8 * 2**20

_REMEMBERED_PIECES = 2**20
_LONGEST_REMEMBERED = 48
_PIECES_PER_CALL = 256

# Two pre-tokenizer configs are recognized: byte-level BPE attaches a space to the following word, and
# word-level BPE drops whitespace. Both split into contractions, letters, digits and other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_KEEPING_SPACES = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_DROPPING_SPACES = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_LOWERCASE = {"type": "Lowercase"}
_NFC = {"type": "NFC"}
_SINGLE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Latin and Cyrillic letters that are unchanged by NFC and remain letters when lowercased.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žА-я]+$"
# Byte-level vocabularies map bytes with no visible Latin-1 character to code points starting at U+0100.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_RESPELLED = {
    byte: 0x100 + i for i, byte in enumerate(_INVISIBLE_BYTES) if byte != ord("\n")
}
_SPELLING_OF_LINES = "".join(chr(_RESPELLED.get(byte, byte)) for byte in range(256))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Broadcast a tokenizer file and return a function that calls `Encoder.encode` on the executors."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"].encode(texts)

    return encode


class Encoder:
    """Encodes text without special tokens, padding or truncation, using a bounded cache of encoded pieces."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._known: dict[bytes, bytes] = {}

        config = json.loads(definition)
        normalizers = list(_flatten_steps(config["normalizer"]))
        splitters = list(_flatten_steps(config["pre_tokenizer"]))
        self._lowers = _LOWERCASE in normalizers
        self._drops_spaces = splitters == _DROPPING_SPACES
        safe_normalizers = [
            _LOWERCASE,
            _NFC,
            *([_SINGLE_SPACES] if self._drops_spaces else []),
        ]
        self.by_pieces = (
            splitters in (_KEEPING_SPACES, _DROPPING_SPACES)
            and all(step in safe_normalizers for step in normalizers)
            and all(map(_is_split_safe, config["added_tokens"]))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Nulls are treated as empty and invalid UTF-8 as U+FFFD."""
        data, text_offsets = from_binary_array(texts)
        is_split = (
            _find_split_points(data)
            if self.by_pieces
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        ids, piece_offsets = from_binary_array(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, encoding only the cache misses."""
        pieces = unique_pieces.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, pieces), object, len(pieces))
        misses = np.flatnonzero(np.equal(encoded, None))
        is_plain = np.array(
            pc.match_substring_regex(
                unique_pieces.take(misses).view(pa.large_string()), _PLAIN_WORD
            )
        )
        is_plain &= self.by_pieces
        for indices, encode in (
            (misses[is_plain], self._encode_words),
            (misses[~is_plain], self._encode_texts),
        ):
            for start in range(0, len(indices), _PIECES_PER_CALL):
                batch = indices[start : start + _PIECES_PER_CALL]
                ids, counts = encode(pieces[batch])
                encoded[batch] = np.array(
                    to_binary_array(
                        np.array(ids, np.uint32), 4 * lengths_to_offsets(counts)
                    )
                )
        if len(self._known) + len(misses) > _REMEMBERED_PIECES:
            self._known, misses = {}, np.arange(len(pieces))
        cacheable = misses[
            pc.binary_length(unique_pieces).to_numpy()[misses] <= _LONGEST_REMEMBERED
        ]
        self._known.update(zip(pieces[cacheable], encoded[cacheable], strict=True))
        return pa.array(encoded, pa.large_binary())

    def _encode_texts(self, pieces: np.ndarray) -> tuple[list[int], list[int]]:
        texts = [piece.decode(errors="replace") for piece in pieces]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return list(chain.from_iterable(ids)), list(map(len, ids))

    def _encode_words(self, words: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Encode plain words. Several times faster than `_encode_texts`: normalizes in bulk and skips regex splits."""
        lines = b"\n".join(words).decode()
        lines = lines.lower() if self._lowers else lines
        lines = lines.replace(" ", "") if self._drops_spaces else lines
        encoding = self._model.encode(
            codecs.charmap_decode(lines.encode(), "strict", _SPELLING_OF_LINES)[0]
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of split points, with one entry before each byte and one at the end."""

    def is_in(charset: bytes) -> np.ndarray:
        return np.frombuffer(
            text.translate(bytes(byte in charset for byte in range(256))), bool
        )

    text = data.tobytes()
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_whitespace = is_space | is_newline
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    is_lead_byte = (data >= 0xC3) & (data < 0xE0)
    starts_non_whitespace = is_visible_ascii | is_lead_byte
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible_ascii[:-1] & is_whitespace[1:]
    is_split[2:-1] |= is_lead_byte[:-2] & is_whitespace[2:] & (data[1:-1] >= 0x80)
    is_split[:-2] |= is_whitespace[:-1] & starts_non_whitespace[1:]
    is_split[1:-1] |= is_newline[:-1] & starts_non_whitespace[1:]
    is_split[1:-1] |= (
        is_in(string.ascii_letters.encode())[:-1] & is_in(b'!"#$%&()*,-./:;?')[1:]
    )
    return is_split


def _flatten_steps(stage: dict | None) -> Iterator[dict]:
    """Yield the steps of a normalizer or pre-tokenizer, omitting `trim_offsets` since it does not affect ids."""
    if stage and stage["type"] == "Sequence":
        for step in stage.get("normalizers", stage.get("pretokenizers")):
            yield from _flatten_steps(step)
    elif stage:
        yield {name: value for name, value in stage.items() if name != "trim_offsets"}


def _is_split_safe(added_token: dict) -> bool:
    """Return whether an added token, which is matched before pre-tokenization, is unaffected by splitting the text."""
    content = added_token["content"]
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    is_split = (
        content.split() != [content]
        or _find_split_points(np.frombuffer(content.encode(), np.uint8)).any()
    )
    return not (is_context_sensitive or is_split or content.isalpha())
