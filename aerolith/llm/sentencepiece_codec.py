"""SentencePiece encoding and decoding with array operations over batches.

Only distinct words are encoded, those of equal length together. At each end
position, the last piece of the best encoding up to there is chosen among all
vocabulary pieces that end there: substrings are hashed and looked up in the
sorted piece hashes, and the winner leaves a back pointer. For a unigram model
the best encoding has the largest sum of scores. A BPE model merges pairs by
rank instead, and its result is the only path on which every two neighbouring
pieces stay apart under those merges, so the search follows that rule and gives
exactly the pieces that merging gives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, islice, tee
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from aerolith.llm.words import slices

_SPACE = "▁"
_NONE = -1
_BEGUN_SHIFT = np.uint64(42)
_KEPT_WORDS = 400_000  # words that a task remembers, about 100 MB


class _Lookup:
    """Values of sorted 64-bit keys; a bit table turns most absent keys away first."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.present = np.zeros(1 << 21, bool)
        self.present[self.keys >> np.uint64(43)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        out = np.full(len(keys), _NONE)
        if len(self.keys):
            rows = np.flatnonzero(self.present[keys >> np.uint64(43)])
            keys = keys[rows]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            same = self.keys[at] == keys
            out[rows[same]] = self.values[at[same]]
        return out


class _Model(NamedTuple):
    processor: sentencepiece.SentencePieceProcessor
    unigram: bool
    pieces: _Lookup          # ids of the ordinary pieces by hash
    begun: np.ndarray        # by the first bits of a hash: whether a piece may begin so
    scores: np.ndarray       # by id
    longest: int             # characters in the longest piece
    bytes_at: np.ndarray     # id of each byte's piece, or the unknown id
    unknown: int
    left: np.ndarray         # by id: the two pieces that merge into it, itself if none
    right: np.ndarray
    merges: _Lookup          # rank of the piece that two ids merge into
    rank: np.ndarray         # by id: order of merging, single characters first


def _hashes(chars: np.ndarray, begun: np.ndarray) -> np.ndarray:
    """Hashes of equally long character rows; marks those of all their beginnings."""
    out = np.zeros(len(chars), np.uint64)
    for i in range(chars.shape[1]):
        out = _extend(out, chars[:, i])
        begun[out >> _BEGUN_SHIFT] = True
    return out


def _extend(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    x = (hashes ^ (chars.astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


@lru_cache(maxsize=2)
def _load(path: str) -> _Model:
    spec = model_pb2.ModelProto()
    with open(path, "rb") as f:
        spec.ParseFromString(f.read())
    kind = model_pb2.ModelProto.SentencePiece
    unigram = spec.trainer_spec.model_type == model_pb2.TrainerSpec.UNIGRAM
    if not unigram and spec.trainer_spec.model_type != model_pb2.TrainerSpec.BPE:
        raise ValueError("only unigram and BPE models are supported")
    if any(p.type == kind.USER_DEFINED for p in spec.pieces):
        raise ValueError("user-defined pieces are not supported")
    ordinary = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
    if any(_SPACE in p.lstrip(_SPACE) for p in ordinary):
        raise ValueError("pieces that reach over the end of a word are not supported")
    unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kind.UNKNOWN)
    by_length: dict[int, list[str]] = {}
    for p in ordinary:
        by_length.setdefault(len(p), []).append(p)
    begun = np.zeros(1 << 22, bool)
    keys = np.concatenate([_hashes(_codes(ps), begun) for ps in by_length.values()])
    ids = np.array([ordinary[p] for ps in by_length.values() for p in ps])
    bytes_at = np.full(256, unknown)
    for i, p in enumerate(spec.pieces):
        if p.type == kind.BYTE:
            bytes_at[int(p.piece[1:-1], 16)] = i
    scores = np.array([p.score for p in spec.pieces])
    n = len(scores)
    left, right, rank = np.arange(n), np.arange(n), np.zeros(n, np.int64)
    table: dict[tuple[int, int], int] = {}
    if not unigram:
        # Higher scores merge first; pieces of one character are there from the start.
        longer = sorted((p for p in ordinary if len(p) > 1), key=lambda p: -spec.pieces[ordinary[p]].score)
        place = 0
        last = None
        for p in longer:
            if spec.pieces[ordinary[p]].score != last:
                place, last = place + 1, spec.pieces[ordinary[p]].score
            rank[ordinary[p]] = place
        for p in longer:
            for cut in range(1, len(p)):
                a, b = ordinary.get(p[:cut]), ordinary.get(p[cut:])
                if a is not None and b is not None:
                    table[a, b] = rank[ordinary[p]]
            left[ordinary[p]], right[ordinary[p]] = _last_merge(p, ordinary, rank)
    pairs = np.array(list(table), np.int64).reshape(-1, 2)
    merges = _Lookup(_pair_key(pairs[:, 0], pairs[:, 1]), np.array(list(table.values()), np.int64))
    return _Model(sentencepiece.SentencePieceProcessor(model_file=path), unigram, _Lookup(keys, ids), begun, scores,
                  max(by_length), bytes_at, unknown, left, right, merges, rank)


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number of its own for each pair of ids, spread over 64 bits."""
    return ((a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


def _last_merge(piece: str, ids: dict[str, int], rank: np.ndarray) -> tuple[int, int]:
    """The two pieces that are left of a piece's characters before its last merge."""
    parts = list(piece)
    while len(parts) > 2:
        options = [(rank[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
        if not options:
            return ids[piece], ids[piece]
        _, i = min(options)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    a, b = (ids.get(p) for p in parts)
    return (ids[piece], ids[piece]) if a is None or b is None else (a, b)


def _stay_apart(m: _Model, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging by rank leaves a next to b, each as it is.

    Undoes the merges inside both, latest first. They stay apart if at no time
    the two pieces at the border could merge before the merge just undone.
    """
    ok = np.ones(len(a), bool)
    live = np.arange(len(a))
    a, b = a.copy(), b.copy()
    limit = np.full(len(a), np.iinfo(np.int64).max)  # twice a rank, one more if the right side merged
    while len(live):
        merged = m.merges.find(_pair_key(a, b))
        meets = (merged != _NONE) & (2 * merged < limit)
        ok[live[meets]] = False
        whole_a, whole_b = m.left[a] == a, m.left[b] == b
        go = ~meets & ~(whole_a & whole_b)
        live, a, b, whole_a, whole_b = live[go], a[go], b[go], whole_a[go], whole_b[go]
        # Of equal ranks the leftmost pair merges first, so the right side is undone first.
        undo_a = ~whole_a & (whole_b | (m.rank[a] > m.rank[b]))
        limit = np.where(undo_a, 2 * m.rank[a], 2 * m.rank[b] + 1)
        a, b = np.where(undo_a, m.right[a], a), np.where(undo_a, b, m.left[b])
    return ok


def _encode_equal(m: _Model, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of equally long words: (length of the piece ending at each position, its id).

    Positions run from 1; an id of -1 stands for a character without a piece.
    """
    n, length = chars.shape
    total = np.full((n, length + 1), -np.inf)
    total[:, 0] = 0
    size, piece = np.zeros((n, length + 1), np.int64), np.full((n, length + 1), _NONE)
    floor = m.scores.min() - 10.0  # as dear as an unknown character
    ending: list[list[tuple]] = [[] for _ in range(length + 1)]
    for start in range(length):
        rows, h = np.arange(n), np.zeros(n, np.uint64)
        for end in range(start + 1, min(length, start + m.longest) + 1):
            h = _extend(h, chars[rows, end - 1])
            ids = m.pieces.find(h)
            # A character without a piece always stands alone.
            hits = np.flatnonzero(ids != _NONE) if end > start + 1 else np.arange(n)
            ending[end].append((rows[hits], ids[hits], np.full(len(hits), start)))
            more = m.begun[h >> _BEGUN_SHIFT]
            rows, h = rows[more], h[more]
            if not len(rows):
                break
    for end in range(1, length + 1):
        # Later starts first: of equal values, the last one written stays, which is the longest piece.
        rows, ids, starts = map(np.concatenate, zip(*ending[end][::-1]))
        ending[end] = []
        value = total[rows, starts]
        if m.unigram:
            value = value + np.where(ids == _NONE, floor, m.scores[ids])
            order = np.argsort(value, kind="stable")
        else:
            # At most one piece fits.
            before = piece[rows, starts]
            check = np.flatnonzero((before != _NONE) & (ids != _NONE) & (value == 0))
            value[check[~_stay_apart(m, before[check], ids[check])]] = -np.inf
            order = np.arange(len(rows))
        order = order[value[order] > -np.inf]
        rows = rows[order]
        total[rows, end], size[rows, end], piece[rows, end] = value[order], end - starts[order], ids[order]
    return size, piece


def encode_words(m: _Model, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of pieces of every word, and the ids of all words in a row."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    by_length = np.argsort(lengths, kind="stable")
    groups = np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1) if words else []
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for members in groups:
        length = int(lengths[members[0]])
        step = max(1, (1 << 19) // max(1, length * min(length, m.longest)))
        for at in range(0, len(members), step):
            some = members[at:at + step]
            size, piece = _encode_equal(m, _codes([words[i] for i in some.tolist()]))
            # Walk all back pointers together, from the ends.
            spot, rows, path = np.full(len(some), length), np.arange(len(some)), []
            while len(rows):
                path.append((rows, spot[rows], piece[rows, spot[rows]]))
                spot[rows] -= size[rows, spot[rows]]
                rows = rows[spot[rows] > 0]
            row, end, ids = (np.concatenate([p[k] for p in path[::-1]]) for k in range(3))
            order = np.lexsort((end, row))
            row, end, ids = row[order], end[order], ids[order]
            strange = np.isin(row, row[ids == _NONE])
            for r in np.unique(row[strange]):
                a, b = np.searchsorted(row, (r, r + 1))
                spelled = _spell(m, words[some[r]], end[a:b], ids[a:b])
                owners.append(np.full(len(spelled), some[r]))
                found.append(spelled)
            owners.append(some[row[~strange]])
            found.append(ids[~strange])
    owner = np.concatenate(owners)
    return np.bincount(owner, minlength=len(words)), np.concatenate(found)[np.argsort(owner, kind="stable")]


def _spell(m: _Model, word: str, ends: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Byte pieces for characters without a piece, or one unknown for a run of them."""
    out: list[int] = []
    bytewise = m.bytes_at[0] != m.unknown
    for end, i in zip(ends.tolist(), ids.tolist()):
        if i != _NONE:
            out.append(i)
        elif bytewise:
            out += m.bytes_at[list(word[end - 1].encode())].tolist()
        elif not out or out[-1] != m.unknown:
            out.append(m.unknown)
    return np.array(out, np.int64)


def _units(m: _Model, text: str) -> list[str]:
    """The normalised text, cut before each space mark that follows another character."""
    text = m.processor.normalize(text)
    pieces = text.split(_SPACE)
    out, marks = ([pieces[0]] if pieces[0] else []), 0
    for p in pieces[1:]:
        marks += 1
        if p:
            out.append(_SPACE * marks + p)
            marks = 0
    return out + [_SPACE * marks] * (marks > 0)


class _Encoded:
    """Words that this task has encoded, with their pieces; starts anew when full."""

    def __init__(self, model: _Model):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.sizes, self.first, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def catch_up(self) -> None:
        """Encode the words that were numbered since the last call."""
        sizes, ids = encode_words(self.model, list(islice(self.index, len(self.sizes), None)))
        self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids.astype(np.int32)])
        self.first = np.cumsum(self.sizes) - self.sizes


def encode_batches(path: str, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Piece ids of every text of every batch. Some texts at a time, which bounds the memory."""
    known = _Encoded(_load(path))
    for texts in batches:
        parts = [_encode_some(known, texts[some]) for some in slices(texts, 1 << 21)]
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _encode_some(known: _Encoded, texts: pa.Array) -> pa.Array:
    if len(known.index) > _KEPT_WORDS:
        known.clear()
    number, used = known.index.__getitem__, []
    for text in texts.to_pylist():
        units = _units(known.model, text) if text else []
        used.append(np.fromiter(map(number, units), np.int32, len(units)))
    known.catch_up()
    return pa.concat_arrays([_look_up(known, used[at:at + 500]) for at in range(0, len(used), 500)])


def _look_up(known: _Encoded, used: list[np.ndarray]) -> pa.Array:
    words = np.concatenate(used)
    n = known.sizes[words]
    total = np.concatenate(([0], np.cumsum(n)))
    ids = known.ids[np.arange(total[-1]) + np.repeat(known.first[words] - total[:-1], n)]
    ends = np.cumsum([0, *map(len, used)])
    return pa.ListArray.from_arrays(pa.array(total[ends], pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=2)
def _surfaces(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces' UTF-8 bytes in a row, their first bytes and lengths; control pieces are empty."""
    p = _load(path).processor
    texts = []
    for i in range(p.vocab_size()):
        piece = p.id_to_piece(i)
        if p.is_byte(i):
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif p.is_unknown(i):
            texts.append(p.decode([i]).encode())
        else:
            texts.append(b"" if p.is_control(i) else piece.replace(_SPACE, " ").encode())
    sizes = np.array([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes


def decode_batch(path: str, lists: pa.Array) -> pa.Array:
    data, first, sizes = _surfaces(path)
    out = []
    for ids in lists:
        if not ids.is_valid:
            out.append(None)
            continue
        ids = ids.values.to_numpy(zero_copy_only=False).astype(np.int64)
        n = sizes[ids]
        spots = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[ids], n)
        # The first space is the one that encoding puts before every text.
        out.append(data[spots].tobytes().decode("utf-8", "replace").removeprefix(" "))
    return pa.array(out, pa.string())


def _shared_file(spark: SparkSession, path: str) -> str:
    """Send the model file to all executors; returns the name to open it by there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode_pieces(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Ids of the SentencePiece pieces of a whole text, as ``array<int>``.

    ``model_path`` names a unigram or BPE model file that the driver can read.
    Null and empty texts give an empty array.
    """
    name = _shared_file(spark, model_path)

    @F.arrow_udf("array<int>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(SparkFiles.get(name), batches)

    return of_batches(text)


def encode_and_verify(spark: SparkSession, text: Column, model_path: str) -> Column:
    """``pieces`` as from ``encode_pieces``, and ``round_trip``, true if they decode to the text again."""
    name = _shared_file(spark, model_path)

    @F.arrow_udf("pieces array<int>, round_trip boolean")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        path = SparkFiles.get(name)
        ours, theirs = tee(batches)
        for pieces, texts in zip(encode_batches(path, ours), theirs):
            same = pc.equal(decode_batch(path, pieces), pc.fill_null(texts, ""))
            yield pa.StructArray.from_arrays([pieces, same], ["pieces", "round_trip"])

    return of_batches(text)


def decode_pieces(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text that piece ids stand for; null for null."""
    name = _shared_file(spark, model_path)

    @F.arrow_udf("string")
    def of_batch(lists: pa.Array) -> pa.Array:
        return decode_batch(SparkFiles.get(name), lists)

    return of_batch(ids)
