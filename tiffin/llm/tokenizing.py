"""Encode texts as token ids, using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. Texts are therefore split where the tokenizer would split them anyway,
the library encodes each distinct fragment once, and NumPy concatenates the ids. The result is identical
to encoding the whole text. Special token strings in the input are treated as ordinary text.
"""

import json
import os
import secrets
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer

from tiffin.llm.arrays import from_binary, iter_chunk_slices, to_binary
from tiffin.llm.fragment_cache import FragmentCache
from tiffin.llm.tasks import make_text_udf

TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-worker cache capacity, in bytes of fragments. Uncached fragments are re-encoded whenever they occur.
REMEMBERED_BYTES = 16 * 1024**2
# Words vary by language and source, so a full cache evicts entries after this many misses per cached fragment.
_STALE_CACHE_MISS_RATIO = 0.5
_SHORT_KEY_BYTES, _LONG_KEY_BYTES = 16, 64
_BYTES_PER_CALL = 8 * 1024
_MODEL_CALL_BYTES, _WORDS_IN_A_RUN = 64 * 1024, 64

# Initial pipeline steps of tokenizers that never merge characters across the ``_find_fragment_boundaries`` splits.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_CHARACTER_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}]
# Bytes that cannot begin a whitespace character in UTF-8.
_IS_VISIBLE_BYTE = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
# A fragment that byte-level pre-tokenization leaves intact. Regex engines may disagree on letters in later Unicode blocks.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{800}-\x{10FFFF}]+$"
# A byte-level vocabulary maps printable bytes to themselves, and the rest to characters starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)
# Word delimiter: the character for a byte that never occurs in UTF-8.
_WORD_END = "\xff"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, falling back to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, for executors to pass to ``encoder_of``."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens``: the token count of ``text`` plus one end token. Null or empty text counts as 1."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(encoder_of(tokenizer_broadcast.value).encode(texts, end_id=0)[1])
        )

    return docs.withColumn(
        "n_tokens", make_text_udf(docs.sparkSession, count_tokens, "bigint")("text")
    )


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> "Encoder":
    return Encoder(tokenizer_json)


class Encoder:
    """A tokenizer with a cache of encoded fragments."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        config = json.loads(tokenizer_json)
        self._may_cut = _supports_fragment_splitting(config)
        self._model = (
            Tokenizer(self._tokenizer.model)
            if self._may_cut and _is_plain_word_bpe(config)
            else None
        )
        self._joined = (
            _build_mergeable_byte_pairs(config["model"]["vocab"])
            if self._model
            else None
        )
        self._short = FragmentCache(1, _SHORT_KEY_BYTES)
        self._long = FragmentCache(_SHORT_KEY_BYTES, _LONG_KEY_BYTES)
        self._misses = 0
        # Fragments are batched into one string, delimited by a random token that does not occur in the input.
        self._separator = f"\0{secrets.token_urlsafe(9)}"
        self._tokenizer.add_tokens([AddedToken(self._separator, normalized=False)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by ``end_id``, as a ragged array. Null texts are treated as empty."""
        data, text_offsets = from_binary(texts)
        boundaries = (
            _find_fragment_boundaries(data, text_offsets, self._joined)
            if self._may_cut
            else np.unique(text_offsets)
        )
        token_ids, fragment_offsets = from_binary(
            self._ids_of(to_binary(data, boundaries)), TOKEN_ID_DTYPE
        )
        offsets = fragment_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _room(self) -> int:
        """Return the remaining capacity of each of the two caches, in key bytes."""
        return (REMEMBERED_BYTES - self._short.key_bytes - self._long.key_bytes) // 2

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        if self._room() >= _LONG_KEY_BYTES:
            self._misses = 0
        elif self._misses > _STALE_CACHE_MISS_RATIO * (
            len(self._short) + len(self._long)
        ):
            self._short.forget_rarer_half()
            self._long.forget_rarer_half()
            self._misses = 0
        free_bytes = self._room()
        return self._short.results(
            fragments,
            lambda misses: self._long.results(misses, self._encode_new, free_bytes),
            free_bytes,
        )

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        self._misses += len(fragments)
        texts = fragments.cast(pa.string())
        is_word = (
            np.asarray(pc.match_substring_regex(texts, _SINGLE_WORD_PATTERN))
            if self._model
            else np.zeros(len(texts), bool)
        )
        non_words = texts.filter(~is_word)
        words = texts.filter(is_word)
        encoded = [
            self._ask_library(non_words[chunk])
            for chunk in iter_chunk_slices(non_words, _BYTES_PER_CALL)
        ]
        encoded += [
            self._ask_model(words[chunk])
            for chunk in iter_chunk_slices(words, _MODEL_CALL_BYTES)
        ]
        indices = (
            np.where(is_word, len(non_words) + np.cumsum(is_word), np.cumsum(~is_word))
            - 1
        )
        return pa.chunked_array(encoded, pa.binary()).combine_chunks().take(indices)

    def _ask_library(self, fragments: pa.Array) -> pa.Array:
        text = self._separator.join([*fragments.to_numpy(zero_copy_only=False), ""])
        return _encode_delimited_fragments(self._tokenizer, [text], self._separator)

    def _ask_model(self, words: pa.Array) -> pa.Array:
        """Encode single words using only the BPE merges. Pre-tokenizing them again would triple the cost."""
        data, offsets = from_binary(words)
        text = (
            np.insert(_BYTE_TO_UNICODE.take(data), offsets[1:], ord(_WORD_END))
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_IN_A_RUN].tolist()
        return _encode_delimited_fragments(
            self._model,
            [text[start:end] for start, end in pairwise([*starts, len(text)])],
            _WORD_END,
        )


def _encode_delimited_fragments(
    tokenizer: Tokenizer, texts: list[str], separator: str
) -> pa.Array:
    """Return the token ids of each fragment in ``texts``, where every fragment ends with the ``separator`` token."""
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    token_ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
    )
    ends = np.flatnonzero(token_ids == tokenizer.token_to_id(separator))
    return to_binary(
        np.delete(token_ids, ends), np.append(0, ends - np.arange(len(ends)))
    )


def _is_plain_word_bpe(config: dict) -> bool:
    """Return whether words are encoded by byte-level BPE merges alone, with no merge spanning ``_WORD_END``."""
    model = config["model"]
    if (
        config.get("normalizer")
        or config["pre_tokenizer"]["type"] != "ByteLevel"
        or model.get("type") != "BPE"
    ):
        return False
    if any(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    ):
        return False
    return [token for token in model["vocab"] if _WORD_END in token] == [_WORD_END]


def _supports_fragment_splitting(config: dict) -> bool:
    """Return whether ``_find_fragment_boundaries`` is known to be safe for a tokenizer. If not, texts are encoded whole."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *split_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    if not all(token["special"] for token in config.get("added_tokens", [])):
        return False
    if split_steps == [_WORD_SPLIT]:
        return all(
            step in (*_CHARACTER_NORMALIZERS, _COLLAPSE_WHITESPACE)
            for step in normalizers
        )
    return (
        not split_steps
        and last_step.get("use_regex", True)
        and all(step in _CHARACTER_NORMALIZERS for step in normalizers)
    )


def _build_mergeable_byte_pairs(vocabulary: dict[str, int]) -> np.ndarray:
    """Build a 256x256 mask of the adjacent byte pairs that a token in a byte-level vocabulary can span."""
    pairs = {pair for token in vocabulary for pair in pairwise(token)}
    byte_chars = list(map(chr, _BYTE_TO_UNICODE))
    mergeable_pairs = np.array(
        [[(first, second) in pairs for second in byte_chars] for first in byte_chars]
    )
    # The library may drop an out-of-vocabulary byte and then merge its neighbours.
    is_unknown = np.array([char not in vocabulary for char in byte_chars])
    return mergeable_pairs | is_unknown | is_unknown[:, None]


def _find_safe_split_points(
    data: np.ndarray, mergeable_pairs: np.ndarray
) -> np.ndarray:
    """Find offsets next to characters U+00C0 to U+07FF that no token spans. Parts of rare words are often cached.

    None of these characters is whitespace or part of a contraction, so each side is pre-tokenized as in the full text.
    """
    starts = np.flatnonzero(data - np.uint8(0xC3) < 0xE0 - 0xC3)
    before = starts[starts > 0]
    after = starts[starts + 2 < len(data)] + 2
    prev_bytes = data[before - 1]
    # Whitespace splitting depends on what follows, and an apostrophe that begins a fragment could start a contraction.
    offsets = np.append(
        before[(0x20 < prev_bytes) & (prev_bytes < 0x80)],
        after[data[after] != ord("'")],
    )
    return offsets[~mergeable_pairs[data[offsets - 1], data[offsets]]]


def _find_fragment_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, mergeable_pairs: np.ndarray | None
) -> np.ndarray:
    """Find split offsets: at text boundaries, before a word's space, around its line break, and after its ASCII letters.

    If ``mergeable_pairs`` is given, also split inside words using ``_find_safe_split_points``.
    """
    is_visible = np.append(
        np.frombuffer(data.tobytes().translate(_IS_VISIBLE_BYTE), bool), False
    )
    # Keep the lookahead from a text's trailing whitespace from reaching into the next text.
    is_visible[text_offsets] = False
    next_is_visible = is_visible[1:-1]
    is_line_break = (data[:-1] == ord("\n")) & next_is_visible
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_line_break | (data[:-1] == ord(" ")) & next_is_visible
    is_boundary[1:-1] |= is_line_break | is_letter[:-1] & ~is_letter[1:] & (
        data[1:] < 0x80
    )
    is_boundary[text_offsets] = True
    if mergeable_pairs is not None:
        is_boundary[_find_safe_split_points(data, mergeable_pairs)] = True
    return np.flatnonzero(is_boundary)
