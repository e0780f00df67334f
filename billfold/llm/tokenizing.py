"""Batch tokenization using a tokenizer definition from the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across the boundaries of its pre-tokenizer regex. Texts are
therefore split at positions where that regex always splits, and each task encodes every distinct
*fragment* once. This produces the same ids several times faster. Other tokenizers get whole texts.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from billfold.llm.batches import Ragged, to_byte_arrays

_IDS = pa.list_(pa.uint32())
_MOST_REMEMBERED = 2_000_000
_FRAGMENTS_PER_CALL = 4096

_LETTER = 1
_SPACE = 2
_OTHER_ASCII = 4
_NEVER_WHITE = 8
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITE_LEADS = b"\xc2\xe1\xe2\xe3"
_BYTE_KINDS = bytes(
    (_LETTER if chr(byte).isalpha() else _OTHER_ASCII) * (byte < 128)
    | _SPACE * (byte == ord(" "))
    | _NEVER_WHITE * (byte > ord(" ") and byte not in _WHITE_LEADS)
    for byte in range(256)
)


class Encoder:
    """Matches ``Tokenizer.encode(text, add_special_tokens=False)``, but never truncates or pads."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._added_tokens = [token["content"] for token in settings["added_tokens"]]
        self._by_fragments = _splits_like_byte_level_bpe(settings)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], _IDS)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null text produces no tokens."""
        texts = texts.fill_null("")
        no_split = np.full(len(texts), not self._by_fragments)
        for token in self._added_tokens:
            no_split |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        encoded = pa.concat_arrays(
            [
                self._encode_whole(texts.filter(no_split)),
                self._encode_cut(texts.filter(~no_split)),
            ]
        )
        ordered = encoded.take(np.argsort(np.argsort(~no_split, kind="stable")))
        return Ragged.of_lengths(
            ordered.flatten().to_numpy(), ordered.value_lengths().to_numpy()
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        return pa.array(
            (encode(t, add_special_tokens=False).ids for t in texts.to_pylist()), _IDS
        )

    def _encode_cut(self, texts: pa.Array) -> pa.ListArray:
        data = to_byte_arrays(texts)
        split_points = _find_safe_split_points(data)
        fragments = Ragged(data.values, split_points).to_binary().dictionary_encode()
        ids = self._look_up(fragments.dictionary).take(fragments.indices)
        offsets = ids.offsets.take(np.searchsorted(split_points, data.bounds))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct fragments, encoding only the cache misses."""
        if len(self._known) > _MOST_REMEMBERED:
            # Evict the newest entries, since frequent fragments tend to be cached early.
            retained = slice(_MOST_REMEMBERED // 2)
            self._known, self._known_ids = (
                self._known[retained],
                self._known_ids[retained],
            )
        input_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        offsets = range(0, len(misses), _FRAGMENTS_PER_CALL)
        encoded = [
            self._encode_fragments(misses.slice(i, _FRAGMENTS_PER_CALL))
            for i in offsets
        ]
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        return self._known_ids.take(cache_indices)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments in one call, then split the ids per fragment using token byte lengths.

        Adjacent fragments are concatenated wherever the tokenizer would split them anyway.
        """
        data = to_byte_arrays(fragments)
        safe_splits = _find_safe_split_points(Ragged(data.values, data.bounds[:0]))
        strings = Ragged(
            data.values, np.setdiff1d(data.bounds, safe_splits, assume_unique=True)
        )
        (encoding,) = self._tokenizer.encode_batch_fast(
            [strings.to_binary().cast(pa.string()).to_pylist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.uint32)
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), data.bounds, side="right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _find_safe_split_points(texts: Ragged) -> np.ndarray:
    """Return the offsets of text boundaries, word ends and spaces that precede a word."""
    byte_flags = np.frombuffer(texts.values.tobytes().translate(_BYTE_KINDS), np.uint8)
    before, after = byte_flags[:-1], byte_flags[1:]
    is_split = np.zeros(len(byte_flags) + 1, bool)
    is_split[1:-1] = (before & _LETTER > 0) & (after & _OTHER_ASCII > 0)
    is_split[:-2] |= (before & _SPACE > 0) & (after & _NEVER_WHITE > 0)
    is_split[texts.bounds] = True
    is_split[0] = 0 in texts.bounds
    return np.flatnonzero(is_split)


def _splits_like_byte_level_bpe(settings: dict) -> bool:
    """Check that the tokenizer uses the standard byte-level regex and tokens map to exact bytes."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
