"""SentencePiece encoding and decoding by vectorised merge rounds.

A slice of texts becomes one flat array of characters.  It is cut wherever no
vocabulary piece holds the two characters in a row, so no merge can cross a
cut, and each distinct word between cuts is encoded once.  All words merge at
the same time: a round finds every word's best pair, merges its leftmost
occurrence and closes the gap, until no pair is left.  Decoding gathers the
bytes of all ids from one table.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodspark.llm.words import mix, powers, slices

SPACE = "▁"  # how a vocabulary writes a space
#: A word that still merges after so many rounds is finished pair by pair.
ROUNDS = 48
#: Longer words are not compared with each other.
SAME = 64
_NONE = np.iinfo(np.int32).max
_CODES = 0x110000

codecs.register_error("moodspark_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Vocabulary:
    """The tables of one SentencePiece BPE model without text normalization.

    A symbol is a piece's id, or the number of pieces plus the code point for
    a character that has no piece of its own.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = n = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
        ids = {model.id_to_piece(i): i for i in range(n) if not special[i]}
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        known = {c for piece in ids for c in piece}
        symbol = ids | {c: n + ord(c) for c in known if c not in ids}
        self.symbol_of = np.arange(n, n + _CODES, dtype=np.int32)
        self.class_of = np.zeros(_CODES, np.int32)
        for k, c in enumerate(sorted(known), 1):
            self.symbol_of[ord(c)], self.class_of[ord(c)] = symbol[c], k
        for table in (self.symbol_of, self.class_of):
            table[ord(" ")] = table[ord(SPACE)]
        self.hash_of = mix(self.symbol_of.astype(np.uint64) + np.uint64(1))
        self.kinds = len(known) + 1
        self.joined = np.zeros(self.kinds**2, bool)
        scores = np.unique([-model.get_score(i) for i in ids.values()])
        pairs = []
        for piece, i in ids.items():
            codes = self.class_of[[ord(c) for c in piece]]
            self.joined[codes[:-1] * self.kinds + codes[1:]] = True
            rank = int(np.searchsorted(scores, -model.get_score(i)))
            halves = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            pairs += [(symbol[a] * 2**32 + symbol[b], rank, i) for a, b in halves if a in symbol and b in symbol]
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*sorted(pairs), strict=True))
        surface = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        for b, i in enumerate(self.byte):
            surface[i] = bytes([b])
        self.bytes = np.frombuffer(b"".join(surface), np.uint8)
        self.lengths = np.array([len(s) for s in surface])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.led = np.array([s[:1] == b" " and not t for s, t in zip(surface, special, strict=True)])
        probe = " Ａ  ﬁ\t\n "  # letters and blanks that models with text normalization change
        if encode_texts(self, [probe])[0].tolist() != model.encode(probe):
            raise ValueError("only byte-pair models that leave texts as they are can be used")

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols (the lower merges first), and the piece it gives."""
        wanted = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        return np.where(found, self.ranks[at], _NONE), self.merged[at]


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@cache
def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """An odd base to the powers 0 to n - 1 and 0 to 1 - n, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    back = np.full(n, pow(base, -1, 2**64), np.uint64)
    back[0] = 1
    return powers(n), np.multiply.accumulate(back)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[k]`` to ``starts[k] + lengths[k]`` of all k, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def _pair_by_pair(v: Vocabulary, symbols: np.ndarray) -> list[int]:
    """One word's merges in order of rank, then place, over linked symbols: for the few that take many rounds."""
    own = symbols.tolist()
    after, before = list(range(1, len(own) + 1)), list(range(-1, len(own) - 1))
    rank, piece = (x.tolist() for x in v.rank(symbols[:-1], symbols[1:]))
    waiting = [(r, at, own[at], own[at + 1], p) for at, (r, p) in enumerate(zip(rank, piece, strict=True)) if r != _NONE]
    heapify(waiting)
    seen: dict[tuple[int, int], tuple[int, int]] = {}
    while waiting:
        _, at, left, right, piece = heappop(waiting)
        next_ = after[at]
        if own[at] != left or next_ == len(own) or own[next_] != right:
            continue  # one of the two has merged since
        own[at], own[next_], after[at] = piece, -1, after[next_]
        if after[at] < len(own):
            before[after[at]] = at
        for a, b in ((before[at], at), (at, after[at])):
            if a >= 0 and b < len(own):
                pair = own[a], own[b]
                if pair not in seen:
                    seen[pair] = tuple(int(x[0]) for x in v.rank(np.array(pair[:1]), np.array(pair[1:])))
                if seen[pair][0] != _NONE:
                    heappush(waiting, (seen[pair][0], a, *pair, seen[pair][1]))
    return [s for s in own if s >= 0]


def merge_words(v: Vocabulary, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of every word, one word after another, and how many each has."""
    word = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(symbols)]))
    rank = np.full(len(symbols), _NONE, np.int64)  # of the pair that begins at each symbol
    piece = np.zeros(len(symbols), np.int64)

    def look(at: np.ndarray) -> None:
        at = at[(at >= 0) & (at < len(symbols) - 1)]
        rank[at], piece[at] = v.rank(symbols[at], symbols[at + 1])
        rank[at[word[at] != word[at + 1]]] = _NONE

    look(np.arange(len(symbols)))
    if len(rank):
        rank[-1] = _NONE
    done = []
    for _ in range(ROUNDS):
        if not len(symbols):
            break
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        size = np.diff(np.r_[first, len(word)])
        best = np.minimum.reduceat(rank, first)
        each = np.repeat(best, size)
        over = each == _NONE
        done.append((word[over], symbols[over]))
        hits = np.flatnonzero((rank == each) & ~over)
        if not len(hits):
            symbols = symbols[:0]
            break
        hits = hits[np.r_[True, word[hits[1:]] != word[hits[:-1]]]]  # the leftmost of every word
        symbols[hits] = piece[hits]
        kept = ~over
        kept[hits + 1] = False
        place = np.cumsum(kept) - 1
        symbols, word, rank, piece = symbols[kept], word[kept], rank[kept], piece[kept]
        hits = place[hits]
        rank[hits[hits == len(symbols) - 1]] = _NONE
        look(np.r_[hits - 1, hits])
    if len(symbols):
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        for at, to in zip(first, np.r_[first[1:], len(word)], strict=True):
            pieces = np.array(_pair_by_pair(v, symbols[at:to]))
            done.append((np.full(len(pieces), word[at]), pieces))
    words, pieces = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (word, symbols)
    order = np.argsort(words, kind="stable")
    return pieces[order], np.bincount(words, minlength=len(starts))


def _spelled(v: Vocabulary, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters without a piece become the pieces of their UTF-8 bytes."""
    odd = np.flatnonzero(pieces >= v.size)
    if not len(odd):
        return pieces, counts
    codes, which = np.unique(pieces[odd] - v.size, return_inverse=True)
    spelled = [v.byte[list(chr(c).encode())] for c in codes.tolist()]
    width = np.ones(len(pieces), np.int64)
    width[odd] = np.array([len(s) for s in spelled])[which]
    out = np.repeat(pieces, width)
    out[_ranges((np.cumsum(width) - width)[odd], width[odd])] = np.concatenate([spelled[k] for k in which])
    return out, np.add.reduceat(width, np.cumsum(counts) - counts)


def encode_texts(v: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one text after another, and how many each has; nothing is added to them."""
    codes = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    sizes = np.array([len(t) + 1 if t else 0 for t in texts])
    begins = (np.cumsum(sizes) - sizes)[sizes > 0]
    kinds = v.class_of[codes]
    fresh = np.ones(len(codes), bool)
    np.logical_not(v.joined[kinds[:-1] * v.kinds + kinds[1:]], out=fresh[1:])
    fresh[begins] = True
    starts = np.flatnonzero(fresh)
    lengths = np.diff(np.r_[starts, len(codes)])
    # equal words have equal hashes wherever they stand; the few long ones are all taken as different
    weight, back = _weights(1 << (len(codes) - 1).bit_length())
    hashes = np.add.reduceat(v.hash_of[codes] * weight[: len(codes)], starts) * back[starts]
    long = np.flatnonzero(lengths > SAME)
    hashes[long] = mix(np.arange(len(long), dtype=np.uint64) + np.uint64(2**63))
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    own = lengths[first]
    pieces, counts = merge_words(v, v.symbol_of[codes[_ranges(starts[first], own)]].astype(np.int64), np.cumsum(own) - own)
    pieces, counts = _spelled(v, pieces, counts)
    ids = pieces[_ranges((np.cumsum(counts) - counts)[which], counts[which])]
    totals = np.zeros(len(texts), np.int64)
    totals[sizes > 0] = np.add.reduceat(counts[which], np.searchsorted(starts, begins))
    return ids.astype(np.int32), totals


def decode_ids(v: Vocabulary, ids: np.ndarray) -> str:
    """The text of one list of ids, without the space that encoding puts before it."""
    lengths = v.lengths[ids]
    raw = v.bytes[_ranges(v.starts[ids], lengths)].tobytes()
    shown = np.flatnonzero(lengths)
    led = len(shown) > 0 and v.led[ids[shown[0]]]
    return raw[1 if led else 0 :].decode("utf-8", "moodspark_each_byte")


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the ids of every row's whole text between the model's begin and end ids.

    ``model`` is the path of a SentencePiece BPE file that every executor can
    read.  Ids equal the library's.  Null texts count as empty and have the
    two added ids alone.  Repeated rows are each returned; ids of rows may be
    null; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):  # arrays of a few MB are reused, larger ones paged in anew
                ids, counts = encode_texts(v, part.column("text").fill_null("").to_pylist())
                ends = np.cumsum(counts)
                ids = np.insert(ids, np.c_[ends - counts, ends].ravel(), np.tile([v.begin, v.end], len(counts)))
                offsets = pa.array(np.r_[0, np.cumsum(counts + 2)], pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decoded(ids: Column, model: str) -> Column:
    """The text that a list of ids spells.

    Control ids spell nothing, bytes that are not UTF-8 become U+FFFD, and a
    null list gives an empty text.
    """

    def run(lists: pa.Array) -> pa.Array:
        v = vocabulary(model)
        return pa.array((decode_ids(v, x.values.to_numpy() if x.is_valid else np.zeros(0, int)) for x in lists), pa.string())

    return F.arrow_udf(run, T.StringType())(ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of a list of ids, written as little-endian 32-bit numbers."""

    def run(lists: pa.Array) -> pa.Array:
        return pa.array((hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in lists), pa.string())

    return F.arrow_udf(run, T.StringType())(ids)


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to.

    ``tokenizers`` is the folder of vocabularies (default: ``TOKENIZER_DIR``).
    """
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encoded, ids = encode(spark.read.parquet(f"{root}/documents.parquet"), model), F.col("ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        ids_digest(ids).alias("ids_sha256"),
        F.sha2(decoded(ids, model), 256).alias("decoded_sha256"),
    )
