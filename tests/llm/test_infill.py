"""Fill-in-the-middle examples against plain slicing, and back to the text."""

import hashlib
import random
import re

import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerlens.llm import infill


def plain_example(doc_id, text, seed, percent, suffix_first):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    chance = random.Random(5)
    line = lambda: "".join(chance.choices("ab é😀\r<PSM", k=chance.randrange(12)))
    return [None, "", "\n", "\n\n\n", "no line feed", "one\n", "has <P> inside\nand more\n", "ends with <\nS>\n<", "x" * 5000 + "\ny",
            *("\n".join(line() for _ in range(chance.randrange(40))) for _ in range(150)), "word \n" * 40_000]


@pytest.mark.parametrize("frame_chars, percent, suffix_first", [(1, 100, 50), (20, 60, 0), (1 << 16, 100, 50)])
def test_examples_of_all_texts(spark, documents, tmp_path, frame_chars, percent, suffix_first):
    rows = list(enumerate(texts())) + [(3, "\n\n\n")]
    if frame_chars == 1:
        rows = [r for r in rows if len(r[1] or "") < 10_000]
    infill.write_frames(documents(rows), str(tmp_path / "frames"), frame_chars)
    made = infill.fill_in_middle(infill.read_frames(spark, str(tmp_path / "frames")), 7, percent, suffix_first)
    made = made.withColumn("restored", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    assert {r.form for r in made} == ({"plain", "psm", "spm"} if suffix_first else {"plain", "psm"})
    originals = dict(rows)
    for r in made:
        text = originals[r.doc_id] or ""
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.doc_id, text, 7, percent, suffix_first)
        assert r.restored == text
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()


def test_frames_open_on_their_own():
    text = "".join(f"line {i}\n" for i in range(1000)) + "end"
    framed = infill.FramedText.pack(text, zstandard.ZstdCompressor(), 100)
    assert len(framed.frames) > 50 and framed.n_lines == 1001
    lines = text.splitlines(keepends=True)
    for n in (0, 1, 499, 1000, 1001):
        assert framed.chars(framed.place(n)) == len("".join(lines[:n]))
    assert "".join(framed.between(framed.place(10), framed.place(700))) == "".join(lines[10:700])


def test_no_documents_and_null_ids(spark, documents, tmp_path):
    infill.write_frames(documents([(None, "a\nb\n"), (None, "a\nb\n")]), str(tmp_path / "null"))
    made = infill.fill_in_middle(infill.read_frames(spark, str(tmp_path / "null"))).collect()
    assert len(made) == 2 and made[0] == made[1] and made[0].doc_id is None
    infill.write_frames(documents([]), str(tmp_path / "none"))
    assert infill.fill_in_middle(infill.read_frames(spark, str(tmp_path / "none"))).count() == 0
