"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds the places where personal data can
be: at-signs, plus signs, digits, URL schemes and words that announce an
account or a credential.  A parser for each kind expands from its anchor to the
exact boundaries and validates what it finds, in time linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "link", "account")
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind:string,start:long,end:long>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
# What follows a scheme: a login up to the last at-sign, then the host.
_AUTHORITY = re.compile(r"[^\s/?#]++")
_HOST = re.compile(r"[A-Za-z0-9.-]*+(?::[0-9]{1,5})?")
# Words after which an account number or a credential follows.
CUES = ("iban", "account", "acct", "password", "passwd", "token", "secret", "api_key", "api-key", "api key", "apikey")
_AFTER_CUE = re.compile(r"(?: (?:no|number|key))?\.?[\"']?[ \t]{0,2}([:=#]?)[ \t]{0,2}([\"']?)", re.IGNORECASE)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NUMBER = re.compile(r"[0-9]{8,17}(?![A-Za-z0-9])")
_CREDENTIAL = re.compile(r"[A-Za-z0-9_-]++(?:[.+/~=]++[A-Za-z0-9_-]++)*+=*+")
# What follows "password:", by the quotation mark that opens it.
_PASSWORD = {"": re.compile(r"\S++"), '"': re.compile(r'[^"\r\n]++'), "'": re.compile(r"[^'\r\n]++")}
_KEY_ID = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "0123456789":
        found.add_word(sign, ("digit", 1))
    for word, kind in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("akia", "key")):
        found.add_word(word, (kind, len(word)))
    for cue in CUES:
        found.add_word(cue, ("password" if cue.startswith("pass") else "cue", len(cue)))
    found.make_automaton()
    return found


def _folded(text: str) -> str:
    """``text`` in lower case, with every character in its place."""
    small = text.lower()
    return small if len(small) == len(text) else text.replace("\u0130", "i").lower()


def _secret(text: str) -> bool:
    """Whether a run of characters is long and mixed enough for a credential."""
    return len(text) >= 16 and bool(re.search("[0-9]", text) and re.search("[A-Za-z]", text))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _valid_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _small(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data in ``text``, by start and then kind.

    ``email``, ``ip`` (four parts up to 255), ``card`` (14 to 19 digits with a
    valid check digit) and ``phone`` (``+`` and 10 to 15 digits) never overlap
    their own kind: a candidate that fails its check is passed over whole.
    ``link`` is a URL with a login, ``account`` a number, IBAN or credential
    after a word that announces it in any case, or an access key id.  After
    ``password:`` every value counts, elsewhere credentials are runs of at least
    16 characters with letters and digits.
    """
    spans, done, checked = [], dict.fromkeys(KINDS, 0), 0

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (anchor, length) in _anchors().iter(_folded(text)):
        at = last - length + 1
        if anchor == "digit":
            if at and "0" <= text[at - 1] <= "9":
                continue
            if at >= done["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(map(_small, m[0].split("."))))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 14 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "plus":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15)
        elif anchor == "scheme":
            start = at
            while start > max(done["link"], at - 16) and text[start - 1] in _SCHEME:
                start -= 1
            if start < at and (m := _AUTHORITY.match(text, last + 1)) and (login := m[0].rfind("@")) > 0:
                take("link", start, _HOST.match(text, m.start() + login + 1).end())
        elif anchor == "key":
            if at >= done["account"] and (m := _KEY_ID.match(text, at)):
                take("account", at, m.end())
        elif not (at and text[at - 1].isalnum()):
            cue = _AFTER_CUE.match(text, last + 1)
            start = cue.end()
            if start > last + 1 and start >= done["account"]:
                m = _IBAN.match(text, start)
                if not (m and _valid_iban(m[0])):
                    m = _NUMBER.match(text, start)
                if anchor == "password" and cue[1]:
                    m = _PASSWORD[cue[2]].match(text, start)
                elif not m and start >= checked and (m := _CREDENTIAL.match(text, start)):
                    checked = m.end()
                    m = m if _secret(m[0]) else None
                if m:
                    take("account", start, m.end())
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; spans
    that overlap are replaced together by the kind of the first."""
    parts, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) for every row
    of ``docs``.  A null text counts as empty and has no spans; repeated rows
    are kept; an empty table gives no rows; other columns are ignored."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind and
    ``n_chars``, if there is such a column, counted anew where a text changed.
    Null texts stay null, repeated rows and all other columns stay as they are,
    and an empty table gives no rows."""
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: redact(t, find_spans(t)), na_action="ignore")

    # The row travels in one column, so that its names cannot clash with others.
    cleaned = docs.select(F.struct("*").alias("doc"), clean("text").alias("clean"))
    doc = F.col("doc")
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        counted = F.when(F.col("clean") != doc["text"], F.length("clean")).otherwise(doc["n_chars"])
        new["n_chars"] = counted.cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(new.get(c, doc[c]).alias(c) for c in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
