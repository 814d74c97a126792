"""Finding personal data, also where it is written to escape notice.

Four kinds are found as they stand: email addresses, IP addresses, payment
card numbers and phone numbers.  The text is then rewritten in plain form
(look-alike characters, "name [at] host [dot] com", spelled-out digits), the
same detectors run again, and what they find is mapped back to the characters
of the source text.
"""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import map_texts
from pitchside.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

MAILBOX = string.ascii_letters + string.digits + "._%+-"
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Starts at the first of several digits only, so that long numbers are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]")

# Cyrillic and Greek letters that look like Latin ones, and dots of other scripts.
LOOKALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ․。｡٠", "aeopcyxijsdhABEKMHOPCTXIJSovpABEZHIKMNOPTYX...0", strict=True))
FOREIGN = re.compile(r"[Ͱ-ԯ٠-٩۰-۹०-९․。！-～｡\U0001D7CE-\U0001D7FF]")

# Words for 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
SPELLED = {**DIGIT_WORDS, "plus": "+", "dot": "."}
# Ends of host names after which any plain "at ... dot ..." is taken for an address.
HOST_ENDS = "com|org|net|edu|gov|info|biz|io|de|fr|es|uk|eu|it|nl|ch|at|us|ca"
# Before other ends, these words are no host: "look at the dot product".
NO_HOST = "the|a|an|this|that|each|every|one"
# Cheap signs that a text may hold a disguise at all.
BOXED = re.compile(r"[\[({<]\s*(?:at|dot)\s*[\])}>]")
PLUS_NUMBER = re.compile(r"plus[\s-]+[0-9]")
_NUMBER = rf"(?:{_DIGIT}|[0-9]+)\b"
_DOT = r"(?:\s+dot\s+|\s*[\[({<]\s*dot\s*[\])}>]\s*)"
_PLUS = r"(?:\bplus|\+)[\s-]+"
_NEXT = rf"(?:(?:{_DOT}|\.|[\s,-]+){_NUMBER})"
DISGUISE = re.compile(
    rf"""
    (?P<digits>{_PLUS}{_NUMBER}{_NEXT}*|\b{_NUMBER}{_NEXT}+)
    | (?<!\s)\s*+[\[({{<]\s*(?P<boxed>at|dot)\s*[\])}}>]\s*
    | (?P<at>(?<!\s)\s++at\s+)(?=(?:[a-z0-9-]+\s+dot\s+)+(?:{HOST_ENDS})\b|(?!(?:{NO_HOST})\s)(?:[a-z0-9-]+\s+dot\s+)+[a-z]{{2,}}\b)
    | (?P<dot>(?<!\s)\s++dot\s+)(?=[a-z0-9])
    """,
    re.IGNORECASE | re.VERBOSE,
)
DIGIT_PART = re.compile(rf"[0-9.+]+|plus|dot|{_DIGIT}", re.IGNORECASE)

Span = tuple[int, int, int]  # start, end, place in KINDS


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def detect(text: str) -> list[Span]:
    """Identifiers that stand in the text as they are; leftmost matches that fail their check are dropped."""
    spans: list[Span] = []
    spans += emails(text)
    spans += [(m.start(), m.end(), 1) for m in IP.finditer(text) if all(_in_byte(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NO_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), m.end(), 2))
    if "+" in text:
        spans += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 10 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return spans


def emails(text: str) -> list[Span]:
    """Email addresses, searched outwards from each @ and never back into the address before."""
    spans: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(MAILBOX))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            spans.append((start, host.end(), 0))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    return spans


def _in_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def plain_character(ch: str) -> str:
    """The ASCII character that a look-alike, full-width letter or foreign digit stands for; others stay."""
    if ch in LOOKALIKES:
        return LOOKALIKES[ch]
    if "！" <= ch <= "～":
        return chr(ord(ch) - 0xFEE0)
    return str(unicodedata.decimal(ch, ch))


def may_be_disguised(text: str) -> bool:
    """Whether the slower search for disguises can find anything."""
    lower = text.lower()
    bare = lower
    for mark in ",-.;:!?()":
        bare = bare.replace(mark, " ")
    words = bare.split()
    if "dot" in words or BOXED.search(lower) or PLUS_NUMBER.search(lower):
        return True
    spelled = bytes(map(DIGIT_WORDS.__contains__, words))  # a 1 for each word that spells a digit
    at = spelled.find(1)
    while at >= 0:
        if any(w in SPELLED or w.isdigit() for w in (*words[max(at - 1, 0):at], *words[at + 1:at + 2])):
            return True
        at = spelled.find(1, at + 1)
    return False


def normalise(text: str) -> tuple[str, list[int] | None, list[int] | None]:
    """The text in plain form, with the source start and end of each of its characters.

    Both lists are None when every character kept its place.
    """
    if not text.isascii():
        text = FOREIGN.sub(lambda m: plain_character(m[0]), text)
    if not may_be_disguised(text):
        return text, None, None
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    at = 0

    def copy(to: int) -> None:
        out.append(text[at:to])
        starts.extend(range(at, to))
        ends.extend(range(at + 1, to + 1))

    for m in DISGUISE.finditer(text):
        copy(m.start())
        if m["digits"]:
            figures_end = None  # where the part before ended, if it was in figures
            for part in DIGIT_PART.finditer(text, m.start(), m.end()):
                if part[0][0] in "0123456789.+":
                    # What stands between two numbers in figures stays.
                    first = part.start() if figures_end is None else figures_end
                    figures_end = part.end()
                    out.append(text[first:figures_end])
                    starts.extend(range(first, figures_end))
                    ends.extend(range(first + 1, figures_end + 1))
                else:
                    figures_end = None
                    out.append(SPELLED.get(part[0].lower(), "?"))  # odd letters that only match without case
                    starts.append(part.start())
                    ends.append(part.end())
        else:
            out.append("@" if m["at"] or (m["boxed"] or "").lower() == "at" else ".")
            starts.append(m.start())
            ends.append(m.end())
        at = m.end()
    if not at:
        return text, None, None
    copy(len(text))
    return "".join(out), starts, ends


def find_personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """Spans found as they stand, and all spans, disguised ones included; both by start and kind.

    A disguised span may overlap a plain one that is only a part of it; both are given.
    """
    base = sorted(detect(text), key=lambda s: (s[0], s[2]))
    plain, starts, ends = normalise(text)
    if plain == text:
        return base, base
    found = detect(plain)
    if starts is not None:
        found = [(starts[a], ends[b - 1], kind) for a, b, kind in found]
    return base, sorted({*base, *found}, key=lambda s: (s[0], s[2]))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document's whole text.

    ``n_email`` to ``n_phone`` count what stands there undisguised, and
    ``base_sha256`` is a checksum of its places.  ``spans`` lists everything
    as kind:start:end in code points.  A null text counts as empty.
    """
    def make():
        def scan(texts):
            rows = []
            for text in texts:
                base, spans = find_personal_data((text or b"").decode("utf-8", "replace"))
                counts = [sum(s[2] == kind for s in base) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
            return list(zip(*rows, strict=True))

        return scan

    return map_texts(docs, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", make)


def mask(text: str) -> str:
    """The text with each span of personal data replaced by its kind, such as ``<EMAIL>``."""
    out, at = [], 0
    for start, end, kind in find_personal_data(text)[1]:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; null texts stay null.

    ``n_chars`` follows the new text; other columns stay as they are.
    """
    def make():
        return lambda texts: [[None if t is None else mask(t.decode("utf-8", "replace")) for t in texts]]

    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    masked = map_texts(rows, "masked string", make, keep=("row",))
    length = F.length("masked")
    now = {"text": F.col("masked"), "n_chars": length}
    return masked.select(*[
        now[c].cast(docs.schema[c].dataType).alias(c) if c in now else F.col("row")[c].alias(c) for c in docs.columns
    ])


def run_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    return scan_personal_data(read_table(spark, tables, "documents"))
