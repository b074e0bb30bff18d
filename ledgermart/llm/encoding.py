"""Tokenization with a `tokenizers` BPE file, caching the ids of distinct words on each worker.

Texts are split before whitespace and before punctuation that follows a letter. Byte-level and
word-level BPE tokens never cross these boundaries, so the ids match those from encoding the full
text. Tokenizers that violate this on a probe text are rejected.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from ledgermart.llm.arrays import chunk_slices, lengths_to_offsets
from ledgermart.llm.batches import MEGABYTE
from ledgermart.llm.text import CHAR_CLASSES, LETTER, PUNCTUATION, SPACE

# Token ids are serialized to binary as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = MEGABYTE

# Delimits words within one tokenizer call. It includes a split point, so no word can contain it.
_SEPARATOR = "\x00 "

# Below this code point, all Unicode versions in use classify letters identically. Uppercase letters
# are not used for splitting either, because their lowercase form can end in a combining mark.
_SETTLED_CODES = 0x500

_WORDS_PER_CALL = 128
_CACHE_BYTES = 16 * MEGABYTE
_CACHE_CHUNKS = 256
_PROBE_TEXT = "It's one text,  cut: at   spaces\n\nand\tstops... Über 12 times!\n"


def get_tokenizer_path(name: str) -> str:
    """Return a vocabulary's path in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_shared_encoder(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], pa.Array]:
    """Broadcast a tokenizer and wrap `Encoder.encode` for tasks. Only the driver needs the file."""
    definition = Path(path).read_text(encoding="utf-8")
    Encoder(definition).check()
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)

    return encode


def ids_to_binary(ids: np.ndarray | pa.Buffer, lengths: np.ndarray) -> pa.Array:
    """Pack `ID_TYPE` token ids into a binary array, with `lengths[i]` ids in element i."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


class Encoder:
    """A tokenizer with a size-bounded cache of token ids by word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._divider = self._tokenizer.token_to_id(_SEPARATOR)
        self._cache = self._encoded(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of `ID_TYPE` ids, without adding special tokens."""
        words, offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        _, byte_offsets, data = ids.buffers()
        byte_offsets = pa.py_buffer(np.frombuffer(byte_offsets, np.int32)[offsets])
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, byte_offsets, data]
        )

    def check(self) -> None:
        """Raise `ValueError` if per-word and full-text encoding differ on the probe text."""
        per_word_ids = np.frombuffer(
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py(), ID_TYPE
        )
        if not np.array_equal(per_word_ids, self._ids(_PROBE_TEXT)):
            raise ValueError(
                "this tokenizer makes tokens that depend on neighbouring words"
            )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words. A full cache evicts newer words, which are rarer."""
        cached = self._cache.filter(pc.is_in(self._cache["word"], words))
        new_entries = self._encoded(
            words.filter(pc.invert(pc.is_in(words, cached["word"])))
        )
        if self._cache.nbytes > _CACHE_BYTES:
            self._cache = self._cache[: len(self._cache) * 3 // 4]
        if self._cache["word"].num_chunks > _CACHE_CHUNKS:
            self._cache = self._cache.combine_chunks()
        self._cache = pa.concat_tables([self._cache, new_entries])
        lookup_table = pa.concat_tables([cached, new_entries])
        return (
            lookup_table["ids"]
            .combine_chunks()
            .take(pc.index_in(words, lookup_table["word"]))
        )

    def _encoded(self, words: pa.Array) -> pa.Table:
        """Tokenize words in batches and return a (word, ids) table."""
        strings = words.to_numpy(zero_copy_only=False)
        batches = [
            [*strings[chunk], ""]
            for chunk in chunk_slices(len(strings), _WORDS_PER_CALL)
        ] or [[]]
        ids = np.concatenate([self._ids(_SEPARATOR.join(batch)) for batch in batches])
        lengths = np.diff(np.flatnonzero(ids == self._divider), prepend=-1) - 1
        return pa.table(
            {"word": words, "ids": ids_to_binary(ids[ids != self._divider], lengths)}
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat array of words and each text's offset into it."""
    texts = texts.cast(pa.binary())
    _, text_offsets, buffer = texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    buffer = buffer[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    code_points = np.frombuffer(str(buffer, "utf-8").encode("utf-32-le"), "<u4")
    char_classes = CHAR_CLASSES[code_points]
    is_space = char_classes == SPACE
    is_letter = (char_classes == LETTER) & (code_points < _SETTLED_CODES)
    is_word_boundary = ~is_space[:-1] & is_space[1:] | is_letter[:-1] & (
        char_classes[1:] == PUNCTUATION
    )
    is_char_start = np.frombuffer(buffer, np.uint8)[1:] & 0xC0 != 0x80
    is_split_point = np.zeros(len(buffer) + 1, bool)
    is_split_point[1:-1][is_char_start] = is_word_boundary
    is_split_point[text_offsets] = True
    word_offsets = np.flatnonzero(is_split_point).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(word_offsets) - 1, [None, pa.py_buffer(word_offsets), buffer]
    )
    return words, np.searchsorted(word_offsets, text_offsets)
