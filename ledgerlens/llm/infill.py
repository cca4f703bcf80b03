"""Fill-in-the-middle examples cut from texts in seekable frames.

A text is kept as independent Zstandard frames of whole lines with the running
counts of lines and characters after each.  A cut is found by unpacking the one
frame it falls in; everything else is streamed frame by frame in the order of
the example.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What stands before the prefix, the suffix and the middle of an example.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAMES = "doc_id long, marked boolean, line_ends array<long>, char_ends array<long>, frames array<binary>"
# Characters after which a frame ends with the line.
FRAME_CHARS = 1 << 16


def _line_end(text: str, start: int) -> int:
    """Where the line at ``start`` ends, its line feed included."""
    return text.find("\n", start) + 1 or len(text)


def _count_lines(text: str) -> int:
    return text.count("\n") + (text[-1:] not in ("", "\n"))


class FramedText:
    """A text as frames of whole lines."""

    def __init__(self, line_ends: list[int], char_ends: list[int], frames: list[bytes]):
        self.line_ends, self.char_ends, self.frames = line_ends, char_ends, frames
        self.n_lines = line_ends[-1] if line_ends else 0

    @classmethod
    def pack(cls, text: str, packer: zstandard.ZstdCompressor, frame_chars: int = FRAME_CHARS) -> "FramedText":
        line_ends, char_ends, frames, start, lines = [], [], [], 0, 0
        while start < len(text):
            end = _line_end(text, min(start + frame_chars, len(text)) - 1)
            part = text[start:end]
            lines += _count_lines(part)
            line_ends.append(lines)
            char_ends.append(end)
            frames.append(packer.compress(part.encode("utf-8", "surrogatepass")))
            start = end
        return cls(line_ends, char_ends, frames)

    def unpacked(self, frame: int) -> str:
        return zstandard.decompress(self.frames[frame]).decode("utf-8", "surrogatepass")

    def place(self, lines: int) -> tuple[int, int]:
        """Frame and character in it after the first ``lines`` lines."""
        frame = bisect_right(self.line_ends, lines)
        left = lines - (self.line_ends[frame - 1] if frame else 0)
        if not left:
            return frame, 0
        text, at = self.unpacked(frame), 0
        for _ in range(left):
            at = _line_end(text, at)
        return frame, at

    def chars(self, place: tuple[int, int]) -> int:
        """Characters before a place."""
        return (self.char_ends[place[0] - 1] if place[0] else 0) + place[1]

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> Iterator[str]:
        """The text between two places, a frame at a time."""
        for frame in range(start[0], end[0] + bool(end[1])):
            text = self.unpacked(frame)
            yield text[start[1] if frame == start[0] else 0:end[1] if frame == end[0] else len(text)]


def write_frames(docs: DataFrame, path: str, frame_chars: int = FRAME_CHARS) -> None:
    """Write the texts of ``docs`` (``doc_id``, ``text``) to ``path`` as frames,
    one row per document; a null text is empty and has none."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        longs = pa.list_(pa.int64())
        for batch in batches:
            texts, marked = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                texts.append(FramedText.pack(text, packer, frame_chars))
                marked.append(PREFIX in text or SUFFIX in text or MIDDLE in text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marked, pa.bool_()), pa.array([t.line_ends for t in texts], longs),
                 pa.array([t.char_ends for t in texts], longs), pa.array([t.frames for t in texts], pa.list_(pa.binary()))],
                ["doc_id", "marked", "line_ends", "char_ends", "frames"])

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, FRAMES).write.parquet(path)


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """The framed texts written to ``path``."""
    return spark.read.schema(FRAMES).parquet(path)


def _drawn(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(framed: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``,
    ``output`` and ``output_sha256`` for every row of ``framed`` (see
    :func:`read_frames`).

    Two cuts between lines, each drawn evenly from all places, make a prefix, a
    middle and a suffix.  ``percent`` of the documents are rearranged so that
    the middle comes last, ``suffix_first`` per cent of these as ``spm`` (suffix,
    prefix, middle), the others as ``psm``.  The rest stay ``plain``, as do
    empty texts and those that hold one of the marks; their character counts
    are null.  Draws depend on ``doc_id`` and ``seed``, so repeated ids are cut
    alike and reruns agree; a null id draws like an empty one.  Repeated rows
    are kept; an empty table gives no rows.
    """
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                doc_id, marked, *parts = (column[i].as_py() for column in batch.columns)
                text = FramedText(*parts)
                h1, h2, h3, h4 = _drawn(doc_id, seed)
                start, end = (0, 0), (len(text.frames), 0)
                if marked or not text.n_lines or h3 % 100 >= percent:
                    form, sizes, order = "plain", (None, None), [("", start, end)]
                else:
                    a, b = (text.place(n) for n in sorted(h % (text.n_lines + 1) for h in (h1, h2)))
                    form, sizes = "psm", (text.chars(a), text.chars(b) - text.chars(a))
                    order = [(PREFIX, start, a), (SUFFIX, b, end), (MIDDLE, a, b)]
                    if h4 % 100 < suffix_first:
                        form, order = "spm", [order[1], order[0], order[2]]
                digest, output = hashlib.sha256(), []
                for mark, first, last in order:
                    for part in (mark, *text.between(first, last)):
                        output.append(part.encode("utf-8", "surrogatepass"))
                        digest.update(output[-1])
                rows.append((doc_id, text.n_lines, form, *sizes, b"".join(output), digest.hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            columns[5] = columns[5].cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars",
                                                       "output", "output_sha256"])

    return framed.mapInArrow(arrange, "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, "
                                      "output string, output_sha256 string")


def restored(output: Column, form: Column) -> Column:
    """The text an example was made from.  A text that holds a mark is never
    rearranged, so each mark of a rearranged one stands once."""
    def after(mark: str) -> Column:
        return F.substring_index(output, mark, -1)

    def up_to(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, 1)

    middle = after(MIDDLE)
    return (F.when(form == "psm", F.concat(up_to(after(PREFIX), SUFFIX), middle, up_to(after(SUFFIX), MIDDLE)))
            .when(form == "spm", F.concat(up_to(after(PREFIX), MIDDLE), middle, up_to(after(SUFFIX), PREFIX)))
            .otherwise(output))
