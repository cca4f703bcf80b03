"""Token ids of whole texts, computed inside Spark tasks.

The vocabulary file is read once where the job starts and travels to the tasks
as a broadcast (a few MB), so executors need no copy of it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words whose ids a worker remembers; under 200 MB when full.
WORD_MEMO = 900_000
# Words encoded at one time.
RUN_WORDS = 1000
# Characters of text that are split into words at one time.
CHUNK_CHARS = 1_000_000

_encoders: dict[str, "TextEncoder"] = {}


class TextEncoder:
    """Encodes texts exactly as the ``tokenizers`` library does, faster.

    The supported vocabularies never join characters across a single space or
    line break, so a text is cut there and each distinct word is encoded once
    per worker.  Texts for which a cut could matter (runs of white space,
    special tokens, control characters used as markers here) go through the
    library whole.
    """

    def __init__(self, definition: str, word_memo: int = WORD_MEMO):
        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self._cuts = _splits_at_spaces(spec)
        # Lower-casing ASCII text first leaves fewer different words.
        self._lowers = self._cuts and _only_lowers_ascii(spec)
        # Byte-level pieces begin with their space, so a word after a space has
        # one such piece.  Otherwise a piece ends with a suffix; letters are
        # one piece and signs after them a second.
        suffix = spec["model"].get("end_of_word_suffix")
        self._marks_begin = not suffix
        self._marks = np.zeros(self.library.get_vocab_size(), bool)
        self._marks[[i for t, i in self.library.get_vocab(False).items()
                     if (t.endswith(suffix) if suffix else t.startswith("Ġ"))]] = True
        self._simple = re.compile(r"[\0\1]?[^\W\d_]+([!-&(-/:-@[-`{-~]+)?" if suffix else r"[^\0\1].*", re.DOTALL)
        special = "".join("|" + re.escape(t["content"]) for t in spec["added_tokens"])
        self._joined = re.compile(r"\0?$|[\0\1]?\s|.*(?:\s$" + special + ")", re.DOTALL)
        self._memo: dict[str, bytes | None] = {}
        self._word_memo = word_memo

    def _words(self, text: str) -> list[str]:
        """Words marked by what precedes them (nothing: a space, 0: a line
        break, 1: the start)."""
        if not self._cuts or "\0" in text or "\1" in text:
            return [""]
        if self._lowers and text.isascii():
            text = text.lower()
        return ("\1" + text).replace("\n", " \0").split(" ")

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def _run_ids(self, run: list[str], pieces: int) -> list[bytes]:
        """The ids of words that have ``pieces`` pieces each (0: not known).
        Such words are encoded as one text and told apart by the ids that mark
        a piece; other words are encoded one by one."""
        before = {"\0": "\n", "\1": ""}
        if pieces:
            ids, = self._library_ids([" " + " ".join(w.lstrip("\0\1") for w in run)])
            begins = self._marks[ids] if self._marks_begin else np.roll(self._marks[ids], 1)
            at = np.flatnonzero(begins)
            if len(at) == pieces * len(run):
                edges, data = [*(4 * at[::pieces]).tolist(), 4 * len(ids)], ids.tobytes()
                return [data[a:b] for a, b in zip(edges, edges[1:])]
        return [ids.tobytes() for ids in self._library_ids(
            [before[w[0]] + w[1:] if w[0] in before else " " + w for w in run])]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words; None marks a word that may depend on
        its neighbours."""
        self._memo.update(dict.fromkeys(words))
        runs: list[list[str]] = [[], [], []]
        for word in words:
            if not self._joined.match(word):
                simple = self._simple.fullmatch(word)
                runs[(2 if simple.lastindex else 1) if simple else 0].append(word)
        for pieces, run in enumerate(runs):
            for i in range(0, len(run), RUN_WORDS):
                part = run[i:i + RUN_WORDS]
                self._memo.update(zip(part, self._run_ids(part, pieces)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [self._words(t) for t in texts]
        if len(self._memo) > self._word_memo:
            self._memo.clear()
        self._learn(list(set().union(*words).difference(self._memo)))
        ids = []
        for text, own in zip(texts, words):
            try:
                ids.append(b"".join(map(self._memo.__getitem__, own)))
            except TypeError:  # a None among the words
                ids.append(self._library_ids([text])[0].tobytes())
        return ids


def _splits_at_spaces(spec: dict) -> bool:
    """True for the two layouts known to treat words separately: byte-level
    pieces that carry their leading space, and patterns that drop spaces."""
    first = spec["pre_tokenizer"] or {}
    if first.get("type") == "ByteLevel":
        return first["use_regex"] and not first["add_prefix_space"] and not spec["normalizer"]
    parts = first.get("pretokenizers") or [{}]
    pattern = parts[0].get("pattern", {}).get("Regex", "")
    return parts[0].get("type") == "Split" and parts[0]["invert"] and r"[^\s\p{L}\p{N}]+" in pattern


def _only_lowers_ascii(spec: dict) -> bool:
    """True if words are normalised by composing accents, joining white space
    and lower-casing, of which only the last changes an ASCII word, and white
    space is dropped afterwards."""
    steps = (spec["normalizer"] or {}).get("normalizers") or []
    return ([n["type"] for n in steps] == ["NFC", "Replace", "Lowercase"]
            and steps[1]["pattern"] == {"Regex": r"\s+"} and steps[1]["content"] == " ")


class Vocabulary:
    """A tokenizer file, its digest, and a handle that tasks encode with.

    Python workers keep the ids of up to ``word_memo`` words as long as they
    live, also while they run later stages of a job.
    """

    def __init__(self, spark: SparkSession, path: str, word_memo: int = WORD_MEMO):
        with open(path, encoding="utf-8") as f:
            definition = f.read()
        self.version = hashlib.sha256(definition.encode()).hexdigest()
        self.size = Tokenizer.from_str(definition).get_vocab_size()
        self._definition = spark.sparkContext.broadcast(definition)
        self._word_memo = word_memo

    def encoder(self) -> TextEncoder:
        """This worker's encoder, made at first use.  Call it inside tasks."""
        if self.version not in _encoders:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
            _encoders[self.version] = TextEncoder(self._definition.value, self._word_memo)
        return _encoders[self.version]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``CHUNK_CHARS`` characters with the index of
    their first; null texts are empty."""
    start, chars, chunk = 0, 0, []
    for i, text in enumerate(texts):
        chunk.append(text or "")
        chars += len(chunk[-1])
        if chars >= CHUNK_CHARS:
            yield start, chunk
            start, chars, chunk = i + 1, 0, []
    if chunk:
        yield start, chunk
