"""Token ids for many texts at once, inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

_PIECES_PER_CALL = 256

# In UTF-8, white space beyond ASCII begins with one of the four bytes that are left out here.
_IS_VISIBLE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class CachingEncoder:
    """Gives the ids that a `tokenizers` definition gives without special tokens, but encodes each word only once.

    A byte-level tokenizer never lets a token reach across the start of a space that has a visible character after it.
    Texts are therefore cut there, and the ids of up to `remembered` distinct pieces are kept for later calls; the
    least used ones make room. Any other kind of tokenizer gets the texts whole.
    """

    def __init__(self, definition: str, remembered: int = 750_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _splits_before_words(self._tokenizer)
            else None
        )
        self._remembered = remembered
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end. No text may be null."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, bounds = get_bytes_and_offsets(texts)
        is_cut = _word_start_mask(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        pieces = to_binary_array(data, cuts).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, bounds[1:])],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        while (
            len(self._pieces) > self._remembered
            or self._pieces.nbytes > 32 * self._remembered
        ):
            self._forget_half()
        # Looking the many remembered pieces up among the few wanted ones keeps the hash table small.
        wanted_as = pc.index_in(self._pieces, pieces)
        places = np.full(len(pieces), -1)
        places[wanted_as.drop_null()] = np.flatnonzero(wanted_as.is_valid())
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self._pieces) + np.arange(len(unknown))
        new = pieces.take(unknown)
        self._pieces = pa.concat_arrays([self._pieces, new])
        self._ids = pa.concat_arrays([self._ids, self._encode_joined(new)])
        self._uses = np.pad(self._uses, (0, len(new)))
        self._uses[places] += 1
        return self._ids.take(places)

    def _encode_joined(self, pieces: pa.Array) -> pa.Array:
        """A call costs more than a word does, so words are encoded in a row and parted again by their bytes."""
        data, bounds = get_bytes_and_offsets(pieces)
        joins = _word_start_mask(data)[bounds] & (np.diff(bounds, append=0) > 1)
        joins[::_PIECES_PER_CALL] = False
        ids, _ = self._encode_whole(to_binary_array(data, bounds[~joins]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(self._token_bytes[ids].cumsum(), bounds, "right"), ids
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.zeros(0, np.uint32)]
        for text in texts.cast(pa.large_binary()).to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
        return np.concatenate(ids), np.cumsum(list(map(len, ids)))[1:]

    def _forget_half(self) -> None:
        """Keep the more used half of the pieces. Their counts fade, so that they yield when the texts change."""
        kept = np.sort(np.argsort(-self._uses)[: len(self._uses) // 2])
        self._pieces, self._ids, self._uses = (
            self._pieces.take(kept),
            self._ids.take(kept),
            self._uses[kept] // 2,
        )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array in a row, and the bounds of its values among them, from 0."""
    values = values.cast(pa.large_binary())
    bounds = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of `numbers` between consecutive `bounds` as binary values, without copying them."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * numbers.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(numbers)]
    )


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not (splitter.add_prefix_space or tokenizer.normalizer)
        and isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or " " in token.content for token in added
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes of text each id stands for. A byte-level vocabulary spells each byte as one character."""
    lengths = {number: len(token) for token, number in tokenizer.get_vocab().items()}
    lengths |= {
        number: len(token.content.encode())
        for number, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """For each position up to the end of `data`, whether a space and a visible character follow."""
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    starts[spaces] = _IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]
    return starts
