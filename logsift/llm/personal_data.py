"""Personal data in text, plain or disguised, with spans in the original text.

Plain identifiers are found as written.  Disguised ones are found on a normalised copy: letters and
digits that only look like ASCII are folded, spelled digits become digits, and "(at)", "[dot]" and
the like become the signs they stand for.  Each rewrite remembers where it came from, so a span of
the copy maps back to the characters of the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame

from logsift.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Characters that look like an ASCII one: Cyrillic and Greek letters, then dots and at signs.
LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝһАВЕКМНОРСТХІЈЅοαινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdqwhABEKMHOPCTXIJSoaivpABEZHIKMNOPTYX"))
LOOKALIKES |= {"․": ".", "。": ".", "﹒": ".", "﹫": "@"}
#: Full-width forms stand at a fixed distance from ASCII; mathematical letters and digits decompose to it.
STYLED = {chr(c): plain for c in range(0x1D400, 0x1D800) if (plain := unicodedata.normalize("NFKD", chr(c))).isascii()}
FOLDED = str.maketrans(LOOKALIKES | STYLED | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)})
LOOKALIKE = re.compile("[" + "".join(map(re.escape, LOOKALIKES)) + "！-～\U0001d400-\U0001d7ff]")

#: The digits from zero to nine in English, German, French and Spanish, and other words read as one sign.
DIGITS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
SPELLED = {w: str(i) for language in DIGITS for i, w in enumerate(language.split())} | {"oh": "0", "zwo": "2", "plus": "+", "más": "+"}
_DIGIT_WORD = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + ")"
_AT, _DOT = "(?:at|ät|klammeraffe|arobase|arroba)", "(?:dot|punkt|point|punto)"
#: Rewrites: bracketed signs, "name at host dot tld" and "1 dot 2" in plain words, and spelled digits, also in groups.
#: What is an identifier is left to the patterns above.
DISGUISES = re.compile(
    rf"[ ]?(?P<at>[\[({{<] ?{_AT} ?[\])}}>])[ ]?|[ ]?(?P<dot>[\[({{<] ?{_DOT} ?[\])}}>])[ ]?"
    rf"|(?<=[a-z0-9])(?P<said> {_AT} )(?=[a-z0-9-]+(?: {_DOT} [a-z0-9-]+)+\b)|(?<=[a-z0-9])(?P<then> {_DOT} )(?=[a-z0-9])"
    rf"|\b(?P<digits>{_DIGIT_WORD}(?:[ ,-]{{1,3}}{_DIGIT_WORD})*)\b(?:(?:(?<=plus)|(?<=más))[ -](?=[0-9]))?",
    re.IGNORECASE,
)
#: What every rewrite needs, quick to look for in lower-cased bytes.
SIGN = re.compile(rf"[\[({{<] ?(?:{_AT}|{_DOT})| {_DOT} ".encode())
ONLY_WORDS = bytes(b if chr(b) in "abcdefghijklmnopqrstuvwxyz0123456789" else 32 for b in range(256))
#: The longest ASCII part of each word.
SPELLED_BYTES = {max(w.encode().translate(ONLY_WORDS).split(), key=len) for w in SPELLED}


def maybe_disguised(text: str) -> bool:
    low = text.encode("utf-8", "replace").lower()
    return SIGN.search(low) is not None or not SPELLED_BYTES.isdisjoint(low.translate(ONLY_WORDS).split())


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses around each at sign, in one pass however long the words are."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost, non-overlapping spans of each kind as written; candidates that fail their check are dropped."""
    found = {kind: [] for kind in KINDS}
    found["email"] = emails(text)
    if not DIGIT.search(text):
        return found
    found["ip"] = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= sum(map(m[0].count, "0123456789")) <= 15]
    return found


def normalised(text: str) -> tuple[str, list[int], list[tuple[int, int]]] | None:
    """The text without disguises, where its pieces start (and the last ends), and their spans in ``text``.

    None when there is nothing to undo.
    """
    folded = text.translate(FOLDED) if not text.isascii() and LOOKALIKE.search(text) else text
    pieces, starts, spans = [], [], []
    size = done = 0

    def add(piece: str, start: int, end: int) -> None:
        nonlocal size
        if piece:
            pieces.append(piece)
            starts.append(size)
            spans.append((start, end))
            size += len(piece)

    for m in DISGUISES.finditer(folded) if maybe_disguised(folded) else ():
        add(folded[done : m.start()], done, m.start())
        if m["digits"]:
            for word in re.finditer(_DIGIT_WORD, m["digits"], re.IGNORECASE):
                add(SPELLED[word[0].lower()], m.start("digits") + word.start(), m.start("digits") + word.end())
        else:
            add("@" if m["at"] or m["said"] else ".", m.start(), m.end())
        done = m.end()
    if folded is text and not pieces:
        return None
    add(folded[done:], done, len(text))
    return "".join(pieces), [*starts, size], spans


def original_span(start: int, end: int, starts: list[int], spans: list[tuple[int, int]]) -> tuple[int, int]:
    """Map a span of the normalised text to the characters that it was made from."""

    def place(at: int) -> tuple[int, int]:
        i = bisect_right(starts, at) - 1
        low, high = spans[i]
        rewritten = high - low != starts[i + 1] - starts[i]
        return (low, high) if rewritten else (low + at - starts[i], low + at - starts[i] + 1)

    return place(start)[0], place(end - 1)[1]


def spans_of(text: str) -> list[tuple[str, int, int, bool]]:
    """All (kind, start, end, plain) of a text in code points, by kind and start.

    Disguised identifiers are added where they overlap no plain one.
    """
    plain = plain_spans(text)
    found = [(kind, a, b, True) for kind in KINDS for a, b in plain[kind]]
    if undone := normalised(text):
        taken = sorted(s for kind in KINDS for s in plain[kind])
        copy, starts, spans = undone
        for kind, hidden in plain_spans(copy).items():
            for a, b in hidden:
                a, b = original_span(a, b, starts, spans)
                i = bisect_right(taken, (b, -1))
                if not any(y > a for x, y in taken[max(0, i - len(KINDS)) : i]):
                    found.append((kind, a, b, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in every whole text.

    Returns (doc_id, found ARRAY<STRUCT<kind, start, end, plain>>): code points, end exclusive, by kind
    in the order of ``KINDS`` and then start; ``plain`` tells identifiers as written from disguised ones.
    Null and empty texts have none; repeated rows and null ids are kept as they are.
    """
    kind = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, plain: BOOLEAN>>"
    fields = ("kind", "start", "end", "plain")
    return map_texts(
        docs, {"doc_id": id_col}, text_col, f"found {kind}",
        lambda texts: [[[dict(zip(fields, s)) for s in spans_of(t.decode("utf-8", "replace"))] for t in texts]],
    )


def masked(text: str) -> str:
    """The text with each identifier replaced by its kind in angle brackets."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, a, b, _ in spans_of(text)):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def mask_personal_data(docs: DataFrame, text_col: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """Rewrite ``text_col`` with identifiers masked, beside the ``others``; a null text becomes empty."""
    return map_texts(
        docs, {c: c for c in others}, text_col, f"{text_col} STRING",
        lambda texts: [pa.array([masked(t.decode("utf-8", "replace")) for t in texts], pa.string())],
    )
