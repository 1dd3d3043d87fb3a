"""SentencePiece encoding and decoding of whole text columns with numpy.

A byte-pair model joins, again and again, the two neighbouring symbols whose
piece has the best score, the leftmost on a tie. No piece goes on over the
start of a word, so each word can be joined on its own, and each distinct word
of a batch once. All words take part in a round at the same time: the symbols
of all words stand in one flat array, every word's best pair is a segmented
minimum over the ranks of its pairs, and words without a pair leave the array.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedmart.llm.tokens import buffers, map_text

#: Symbols from here on are characters that are no piece: CHARACTER + code point.
CHARACTER = 1 << 20
#: Words with more symbols are joined with a heap, since each round passes over the whole word.
LONG_WORD = 200
#: The mark that stands for a space in pieces.
SPACE = "▁"

_NO_PAIR = np.int64(2**31 - 1)


@dataclass
class Vocabulary:
    """What encoding and decoding need of a model.

    ``pairs`` are the sorted keys (left symbol << 22 | right symbol) of pairs
    that make a piece, with its ``piece`` and ``rank`` (0 is joined first).
    ``symbols`` gives the symbol of each code point, ``byte_ids`` the id of
    each byte, ``alone`` the ASCII bytes that never join with others, and
    ``shown`` the UTF-8 text of each id.
    """

    pairs: np.ndarray
    piece: np.ndarray
    rank: np.ndarray
    symbols: np.ndarray
    byte_ids: np.ndarray
    alone: np.ndarray
    shown: list[bytes]
    unknown: int
    ends: tuple[int, int]

    @cached_property
    def joined(self) -> dict[int, tuple[int, int]]:
        """Rank and piece of each pair."""
        return dict(zip(self.pairs.tolist(), zip(self.rank.tolist(), self.piece.tolist())))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place in ``pairs`` of each pair, -1 where it makes no piece."""
        key = left.astype(np.int64) << 22 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, at, -1)


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file.

    It must be a byte-pair model that keeps texts as they are, with a space put
    before each; others raise ValueError.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    normal, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
    pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    if (
        model.trainer_spec.model_type != proto.TrainerSpec.BPE
        or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix
        or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        or any(SPACE in text.lstrip(SPACE) for text in pieces)
    ):
        raise ValueError(f"{path}: only byte-pair models without normalisation and pieces over several words are read")

    def symbol(text: str) -> int | None:
        return pieces.get(text, CHARACTER + ord(text) if len(text) == 1 else None)

    found = {}
    for text, i in pieces.items():
        for cut in range(1, len(text)):
            left, right = symbol(text[:cut]), symbol(text[cut:])
            if left is not None and right is not None:
                found[left << 22 | right] = i
    pairs = np.array(sorted(found), dtype=np.int64)
    piece = np.array([found[p] for p in pairs.tolist()], dtype=np.int64)
    score = np.array([p.score for p in model.pieces])
    symbols = CHARACTER + np.arange(0x110000, dtype=np.int32)
    for text, i in pieces.items():
        if len(text) == 1:
            symbols[ord(text)] = i
    symbols[ord(" ")] = symbols[ord(SPACE)]
    joining = {c for text in pieces if len(text) > 1 for c in text.replace(SPACE, " ")}
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
    byte_ids = np.full(256, -1 if model.trainer_spec.byte_fallback else unknown, dtype=np.int64)
    shown = []
    for i, p in enumerate(model.pieces):
        if p.type == kinds.BYTE:
            byte_ids[int(p.piece[3:5], 16)] = i
            shown.append(bytes([int(p.piece[3:5], 16)]))
        elif p.type == kinds.UNKNOWN:
            shown.append(model.trainer_spec.unk_surface.encode())
        else:
            shown.append(b"" if p.type == kinds.CONTROL else p.piece.replace(SPACE, " ").encode())
    return Vocabulary(
        pairs, piece, np.unique(-score[piece], return_inverse=True)[1].astype(np.int64), symbols, byte_ids,
        np.array([b < 0x80 and chr(b) not in joining for b in range(256)]), shown, unknown,
        (model.trainer_spec.bos_id, model.trainer_spec.eos_id),
    )


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def _split(texts: pa.Array, alone: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words that texts consist of, each with the spaces before it, and how many come before each text's end."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    full = pc.greater(pc.binary_length(texts), 0)
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, offset = buffers(pc.if_else(full, pc.binary_join_element_wise(space, texts, nothing), texts))
    if not len(data):
        return pa.array([], pa.large_string()), offset
    space, lonely = data == 0x20, alone[data]
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = (space[1:] & ~space[:-1]) | lonely[1:] | lonely[:-1]
    begins[offset[:-1][offset[:-1] < offset[1:]]] = True
    start = np.flatnonzero(begins)
    places = pa.py_buffer(np.append(start, len(data)).astype(np.int64))
    words = pa.LargeStringArray.from_buffers(len(start), places, pa.py_buffer(np.ascontiguousarray(data)))
    return words, np.searchsorted(start, offset)


def _join_long(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """The pieces of one word, by a heap of its pairs."""
    joined, last = vocabulary.joined, len(symbols)
    after, before = list(range(1, last + 1)), list(range(-1, last - 1))
    heap: list[tuple[int, int, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < last and (found := joined.get(symbols[left] << 22 | symbols[right])):
            heapq.heappush(heap, (found[0], left, symbols[left], symbols[right], found[1]))

    for i in range(last - 1):
        offer(i, i + 1)
    while heap:
        _, left, first, second, piece = heapq.heappop(heap)
        right = after[left]
        if symbols[left] != first or right >= last or symbols[right] != second:
            continue  # one of the two has been joined with another
        symbols[left], symbols[right] = piece, -1
        after[left] = after[right]
        if after[left] < last:
            before[after[left]] = left
        offer(before[left], left)
        offer(left, after[left])
    return [s for s in symbols if s >= 0]


def _join(symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of words given as one flat array of symbols, and how many each word has."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    done_words, done_symbols = [], []
    long = np.flatnonzero(lengths > LONG_WORD)
    first = np.cumsum(lengths) - lengths
    for w in long.tolist():
        pieces = _join_long(symbols[first[w] : first[w] + lengths[w]].tolist(), vocabulary)
        done_words.append(np.full(len(pieces), w))
        done_symbols.append(np.array(pieces, dtype=np.int64))
    short = (lengths <= LONG_WORD)[word]
    word, symbols = word[short], symbols[short].astype(np.int64)
    pair = np.full(len(word), -1)
    inside = np.flatnonzero(word[1:] == word[:-1])
    pair[inside] = vocabulary.find(symbols[inside], symbols[inside + 1])
    while len(word):
        head = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        rank = np.where(pair >= 0, vocabulary.rank[pair], _NO_PAIR) << 32 | np.arange(len(word))
        best = np.minimum.reduceat(rank, head)
        going = best >> 32 != _NO_PAIR
        live = np.repeat(going, np.diff(np.r_[head, len(word)]))
        done_words.append(word[~live])
        done_symbols.append(symbols[~live])
        at = best[going] & 0xFFFFFFFF
        symbols[at] = vocabulary.piece[pair[at]]
        live[at + 1] = False
        at = (np.cumsum(live) - 1)[at]  # where the joined symbols stand once the others have left
        word, symbols, pair = word[live], symbols[live], pair[live]
        for left in (at - 1, at):
            pair[left[left >= 0]] = -1
            left = left[(left >= 0) & (left + 1 < len(word))]
            left = left[word[left] == word[left + 1]]
            pair[left] = vocabulary.find(symbols[left], symbols[left + 1])
    words, found = np.concatenate(done_words), np.concatenate(done_symbols)
    return found[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))


def _to_ids(symbols: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Symbols as ids, with the ids of their bytes for characters that are no piece, and the new counts."""
    other = np.flatnonzero(symbols >= CHARACTER)
    if not len(other):
        return symbols, counts
    kinds, which = np.unique(symbols[other], return_inverse=True)
    spelled = [vocabulary.byte_ids[list(chr(s - CHARACTER).encode())] for s in kinds.tolist()]
    if vocabulary.byte_ids[0] == vocabulary.unknown:
        spelled = [s[:1] for s in spelled]
    size = np.ones(len(symbols), dtype=np.int64)
    size[other] = np.array([len(s) for s in spelled])[which]
    ids = np.repeat(symbols, size)
    ids[_ranges((np.cumsum(size) - size)[other], size[other])] = np.concatenate([spelled[k] for k in which.tolist()])
    word = np.repeat(np.arange(len(counts)), counts)
    return ids, np.bincount(word, weights=size, minlength=len(counts)).astype(np.int64)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Each text's ids, with begin and end, as little-endian unsigned 32-bit integers."""
    words, ends = _split(texts, vocabulary.alone)
    coded = words.dictionary_encode()
    distinct = coded.dictionary
    data, _ = buffers(distinct)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    lengths = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    begin, end = vocabulary.ends
    ids, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    if len(lengths):
        ids, counts = _to_ids(*_join(vocabulary.symbols[points], lengths, vocabulary), vocabulary)
    ids, counts = np.r_[ids, begin, end], np.r_[counts, 1, 1]
    # begin and end are two more words around each text
    around = np.tile([len(lengths), len(lengths) + 1], len(texts))
    order = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(ends, 2)[1:-1], around)
    out = ids[_ranges((np.cumsum(counts) - counts)[order], counts[order])].astype("<u4")
    sizes = np.cumsum(np.r_[0, counts[order]])[ends + 2 * np.arange(len(ends))] * 4
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(sizes), pa.py_buffer(out)])


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The texts that ids stand for; bytes that make no character become U+FFFD each."""
    ids = pc.fill_null(ids.cast(pa.large_binary()), b"")
    offset = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset : ids.offset + len(ids) + 1]
    flat = np.frombuffer(ids.buffers()[2], dtype="<u4", count=(offset[-1] - offset[0]) // 4, offset=offset[0]) if offset[-1] > offset[0] else np.zeros(0, "<u4")
    size = np.array([len(s) for s in vocabulary.shown])
    shown = np.frombuffer(b"".join(vocabulary.shown), dtype=np.uint8)
    out = shown[_ranges((np.cumsum(size) - size)[flat], size[flat])]
    ends = np.cumsum(np.r_[0, size[flat]])[(offset - offset[0]) // 4]
    first = ends[:-1][ends[:-1] < ends[1:]]
    first = first[out[first] == 0x20]  # the space that encoding put before the text
    ends = ends - np.searchsorted(first, ends)
    out = np.delete(out, first)
    try:
        out.tobytes().decode()
    except UnicodeDecodeError:
        texts = [out[a:b].tobytes().decode("utf-8", "surrogateescape") for a, b in zip(ends, ends[1:])]
        return pa.array(["".join("�" if "\udc80" <= c <= "\udcff" else c for c in t) for t in texts], pa.large_string())
    return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out))


def encode(documents: DataFrame, model: str) -> DataFrame:
    """Add ``ids``: each whole text as the SentencePiece model file ``model`` encodes it, with begin and end.

    ``ids`` is binary, each id a little-endian unsigned 32-bit integer, as
    token files for training hold them. A null or empty text has begin and end
    only. Rows stay as they are, repeated ones too; a column ``ids`` that is
    already there is replaced.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(model))
    return map_text(documents, "ids binary", lambda texts: [encode_texts(texts, vocabulary.value)])


def decode(encoded: DataFrame, model: str, into: str = "text") -> DataFrame:
    """Add the text of each row's ``ids``, as ``encode`` makes them, in the column ``into``; null ids give ''."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model))
    return map_text(encoded, f"`{into}` string", lambda ids: [decode_ids(ids, vocabulary.value)], text="ids")
