"""Fill-in-the-middle texts: a document's middle is moved to its end, behind markers.

Cuts fall between words, at places drawn by word number.  To find them in long
texts without walking through them, a Fenwick tree over fixed blocks of bytes
holds how many words end and how many characters begin in each block.  A
descent by halving steps finds the block of every cut of a whole slice of
texts at once, and the place inside is looked up in that block alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodspark.llm.words import byte_view, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that one leaf of the tree covers.
BLOCK = 256

_BYTES = np.arange(256)
_BLANK = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_BEGINS = (_BYTES & 0xC0) != 0x80  # first bytes of UTF-8 characters


class BlockTree:
    """Positions marked in ``flags`` (one column per kind), counted by block in a Fenwick tree."""

    def __init__(self, *flags: np.ndarray):
        self.flags = [np.concatenate([f, np.zeros(-len(f) % BLOCK, bool)]).reshape(-1, BLOCK) for f in flags]
        blocks = len(self.flags[0])
        self.height = 1 << blocks.bit_length()
        self.tree = np.zeros((self.height + 1, len(flags)), np.int64)
        self.tree[1 : blocks + 1] = np.stack([np.count_nonzero(f, axis=1) for f in self.flags], axis=1)
        step = 1
        while step < self.height:  # every node adds up to its parent, level by level
            self.tree[2 * step :: 2 * step] += self.tree[step : -1 : 2 * step]
            step *= 2

    def before(self, position: np.ndarray, kind: int) -> np.ndarray:
        """How many positions of ``kind`` are marked before each position."""
        block, inside = position // BLOCK, position % BLOCK
        total, node = np.zeros(len(position), np.int64), block.copy()
        while node.any():
            total += self.tree[node, kind]
            node &= node - 1
        own = self.flags[kind][np.minimum(block, len(self.flags[kind]) - 1)]
        return total + np.count_nonzero(own & (np.arange(BLOCK) < inside[:, None]), axis=1)

    def find(self, rank: np.ndarray, kind: int) -> np.ndarray:
        """The position of the mark with each rank (from 1) of ``kind``."""
        block, left, step = np.zeros(len(rank), np.int64), rank.copy(), self.height // 2
        while step:
            count = self.tree[block + step, kind]
            further = count < left
            block, left = np.where(further, block + step, block), np.where(further, left - count, left)
            step //= 2
        running = np.cumsum(self.flags[kind][block], axis=1)
        return block * BLOCK + np.argmax(running == left[:, None], axis=1)


def _unit_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the last byte of every word, and of white space that no word follows."""
    solid = ~_BLANK[data]
    last = np.zeros(len(data), bool)
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    ends = last.copy()
    ends[:-1] |= solid[:-1] & ~solid[1:]
    return ends


def infill(
    docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange ``percent`` of all texts for training to fill in their middle.

    Returns ``doc_id``, ``n`` (words, each with the white space before it;
    white space at the end counts as one), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  Form ``psm`` is prefix, suffix, middle;
    ``spm``, given to ``suffix_first`` percent of the rearranged texts, has the
    suffix first; ``plain`` texts are unchanged and have null lengths.  Empty
    and null texts (which become empty) and texts that hold a marker are plain.
    Draws depend on the seed and the id alone, so repeated rows are cut alike
    and rows without an id all draw the same.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = byte_view(part.column("text"))
                tree = BlockTree(_unit_ends(data, offsets), _BEGINS[data])
                first = tree.before(offsets, 0)
                n = np.diff(first)
                keys = [f"{seed}:{'' if i is None else i}".encode() for i in part.column("doc_id").to_pylist()]
                draws = np.array([np.frombuffer(hashlib.sha256(k).digest()[:16], ">u4") for k in keys]).astype(np.int64).reshape(-1, 4)
                units = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
                ranks = (first[:-1, None] + units).ravel()
                places = np.repeat(offsets[:-1], 2)  # a cut after no word is at the start
                places[units.ravel() > 0] = tree.find(ranks[units.ravel() > 0], 0) + 1
                chars = tree.before(np.c_[offsets[:-1], places.reshape(-1, 2)].ravel(), 1).reshape(-1, 3)
                forms, outputs = [], []
                raw = data.tobytes()
                marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
                for start, a, b, end, draw in zip(offsets[:-1].tolist(), *places.reshape(-1, 2).T.tolist(), offsets[1:].tolist(), draws[:, 2:].tolist(), strict=True):
                    text = raw[start:end]
                    if not text or draw[0] % 100 >= percent or any(m in text for m in marks):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, suffix, middle = (m + t for m, t in zip(marks, (raw[start:a], raw[b:end], raw[a:b]), strict=True))
                    forms.append("spm" if draw[1] % 100 < suffix_first else "psm")
                    outputs.append(suffix + prefix + middle if forms[-1] == "spm" else prefix + suffix + middle)
                plain = np.array(forms) == "plain"
                lengths = [pa.array(c, pa.int64(), mask=plain) for c in np.diff(chars, axis=1).T]
                texts = pa.array(outputs, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(forms), *lengths, texts], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of :func:`infill`."""

    def between(begin: str, end: str | None) -> Column:
        start = F.locate(begin, output) + len(begin)
        return F.substring(output, start, F.locate(end, output) - start if end else F.length(output))

    def joined(prefix_end: str, suffix_end: str) -> Column:
        return F.concat(between(PREFIX, prefix_end), between(MIDDLE, None), between(SUFFIX, suffix_end))

    return F.when(form == "psm", joined(SUFFIX, MIDDLE)).when(form == "spm", joined(MIDDLE, PREFIX)).otherwise(output)


def document_infill(spark: SparkSession, root: str) -> DataFrame:
    """All documents rearranged, with digests of the outputs and of the texts rebuilt from them."""
    cut = infill(spark.read.parquet(f"{root}/documents.parquet"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
