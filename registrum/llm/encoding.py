"""Token ids of whole texts with the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registrum.llm import texts

SLICE_BYTES = 16 << 20
_JOINED = 5000  # pieces encoded as one running text
_REMEMBERED = 1_000_000  # pieces, about 50 MB
_SHORT = 32  # bytes
_FEW = 50_000
_LETTER = texts.byte_class((0x41, 0x5A), (0x61, 0x7A))


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> np.ndarray | None:
    """How many bytes of text each token spells, if none reaches across the end of a word; else nothing."""
    from tokenizers.models import BPE
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = _tokenizer(path)
    rule, model, vocabulary = tokenizer.pre_tokenizer, tokenizer.model, tokenizer.get_vocab()
    if not (tokenizer.normalizer is None and isinstance(rule, ByteLevel) and rule.use_regex
            and not rule.add_prefix_space and isinstance(model, BPE) and not model.continuing_subword_prefix
            and not model.end_of_word_suffix and all(x in vocabulary for x in ByteLevel.alphabet())
            and not any(" " in x.content for x in tokenizer.get_added_tokens_decoder().values())):
        return None
    spelled = np.zeros(max(vocabulary.values()) + 1, np.int64)
    spelled[list(vocabulary.values())] = [len(x) for x in vocabulary]
    return spelled


def encode_batch(path: str, rows: Sequence[str | None]) -> list[np.ndarray]:
    """Ids of each text, without added special tokens; a missing text has none."""
    found = _tokenizer(path).encode_batch_fast([x or "" for x in rows], add_special_tokens=False)
    return [np.array(x.ids, dtype="<u4") for x in found]


def _surely_no_space(lead: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a character with these two last bytes is surely no space.

    Of characters beyond ASCII only those of two bytes from U+00C0 up count as sure.
    """
    return (last > 0x20) & (last < 0x7F) | (last >= 0x80) & (lead >= 0xC3) & (lead < 0xE0)


def _piece_starts(part: texts.Slice) -> np.ndarray:
    """Row starts, spaces after a character that is surely none, and whatever ends a run of ASCII letters.

    After any other character the piece just goes on, as it does before one beyond ASCII.
    """
    last, own = part.data[1:-1], part.data[2:]
    ended = _LETTER[last] & ~_LETTER[own] & (own < 0x80)
    cut = np.zeros(len(part.data) + 1, bool)
    cut[2:-1] = _surely_no_space(part.data[:-2], last) & (own == 0x20) | ended
    cut[part.offsets[:-1]] = True
    return np.flatnonzero(cut[:-1])


def _id_rows(ids: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """Rows of ids, 32 bits each, from all ids and where each row ends."""
    bounds = np.append(0, ends).astype(np.int64) * 4
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])


def _encode_pieces(path: str, pieces: pa.StringArray) -> pa.LargeBinaryArray:
    """Ids of each piece.

    Pieces that begin with a space and end with none are encoded as running
    text, many at once: a word ends between them, so the bytes that the tokens
    spell tell where each piece's ids end.  The others are encoded one by one.
    """
    bounds = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)
    joins = (data[bounds[:-1]] == 0x20) & _surely_no_space(data[bounds[1:] - 2], data[bounds[1:] - 1])
    joined = pieces.filter(pa.array(joins))
    ends = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1]
    cuts = np.append(ends[:-1:_JOINED], ends[-1])
    running = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), joined.buffers()[2]).to_pylist()
    ids = np.concatenate([np.zeros(0, "<u4"), *encode_batch(path, running)])
    rows = _id_rows(ids, np.searchsorted(np.cumsum(_token_bytes(path)[ids]), ends[1:]) + 1)
    others = encode_batch(path, pieces.filter(pa.array(~joins)).to_pylist())
    other_rows = _id_rows(np.concatenate([np.zeros(0, "<u4"), *others]), np.cumsum([len(x) for x in others]))
    place = np.where(joins, np.cumsum(joins), len(joined) + np.cumsum(~joins)) - 1
    return pa.concat_arrays([rows, other_rows]).take(pa.array(place))


_known: dict[str, tuple[pa.StringArray, pa.LargeBinaryArray]] = {}  # by tokenizer: pieces met before, and their ids


def _piece_ids(path: str, pieces: pa.StringArray) -> pa.LargeBinaryArray:
    """Ids of each of some distinct pieces.

    Short pieces are remembered, since most of them return in later texts.
    When they become too many, only those of the latest texts stay.  Looking
    up a few pieces among very many would take longer than encoding them.
    """
    known, ids = _known.get(path, (pieces[:0], pa.array([], pa.large_binary())))
    if len(known) > max(_FEW, 20 * len(pieces)):
        return _encode_pieces(path, pieces)
    place = pc.index_in(pieces, value_set=known)
    if not place.null_count:
        return ids.take(place)
    missing = place.is_null().to_numpy(zero_copy_only=False)
    new = pieces.filter(pa.array(missing))
    fresh = _encode_pieces(path, new)
    place = np.where(missing, len(known) + np.cumsum(missing) - 1, place.fill_null(0))
    found = pa.concat_arrays([ids, fresh]).take(pa.array(place))
    if len(known) + len(new) > _REMEMBERED:
        known, ids, new, fresh = known[:0], ids[:0], pieces, found
    short = pc.binary_length(new).to_numpy() <= _SHORT
    short[_REMEMBERED:] = False
    _known[path] = tuple(pa.concat_arrays([old, x.filter(pa.array(short))]) for old, x in ((known, new), (ids, fresh)))
    return found


def encode_column(path: str, column: pa.Array) -> Iterator[np.ndarray]:
    """Ids of each text of a column in order, as :func:`encode_batch` gives them.

    Where the tokenizer allows it, each distinct piece of text is encoded once
    per slice of the column and its ids are copied to every place.  A slice in
    which an added token is spelled out is encoded text by text.
    """
    for part in texts.slices(column, SLICE_BYTES):
        data = part.data.tobytes()
        added = _tokenizer(path).get_added_tokens_decoder().values()
        if not data or _token_bytes(path) is None or any(x.content.encode() in data for x in added):
            yield from encode_batch(path, column.slice(part.first, part.rows).to_pylist())
            continue
        starts = _piece_starts(part)
        bounds = np.append(starts, len(part.data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        _, ends, ids = _piece_ids(path, pieces.dictionary).take(pieces.indices).buffers()
        ends = np.frombuffer(ends, np.int64, len(starts) + 1) // 4
        ids = np.frombuffer(ids, "<u4", ends[-1])
        rows = ends[np.searchsorted(starts, part.offsets)]
        for low, high in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            yield ids[low:high]
