"""Find and mask personal data, also where its writer disguised it.

Identifiers are found twice.  First in the text as it stands.  Then a transducer
rewrites disguises to plain characters: letters and digits from other scripts or
wide forms, spelled-out digits, and the words "at" and "dot" in place of the
signs.  It keeps, for each rewritten character, the source characters that it
came from, so what is found in the rewritten text is reported at its place in
the original.  Numbers that are spelled only in part, and spelled IP addresses,
are sought in a second rewriting, which adds to what the first one shows.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F, types as T

from skyfold.llm.columns import per_text, replace_columns

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits: from the run's start it would have matched or failed alike.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like these Latin letters.
_LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТУХЅІЈаеорсухѕіјԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοѵ",
    "ABEKMHOPCTYXSIJaeopcyxsijdqwABEZHIKMNOPTYXov")
_INVISIBLE = "­​‌‍⁠﻿"
_DIGITS = {word: str(i % 10) for i, word in enumerate(
    ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "oh"])}
_NUMBER_WORD = "(?:plus|" + "|".join(_DIGITS) + "|[0-9])"

# White space before a bracket is taken from its start on or not at all, so that long runs of it are read once.
_BRACKETED = r"(?<!\s)\s*+[\[({{<]\s*{}\s*[\])}}>]\s*"
_AT, _DOT = _BRACKETED.format("(?:at|@)"), _BRACKETED.format(r"(?:dot|\.)")
_SPOKEN = r"(?<=[A-Za-z0-9])\s+{}\s+(?=[A-Za-z0-9])"
_SIGN = (
    rf"(?P<at>{_AT}|{_SPOKEN.format('at')}(?=[A-Za-z0-9-]+(?:\s+dot\s|{_DOT})))"
    rf"|(?P<dot>{_DOT}|{_SPOKEN.format('dot')})")
_ODD = rf"(?P<odd>[{_INVISIBLE}Ͱ-ԯ٠-٩۰-۹‐-―−！-～\U0001d400-\U0001d7ff])"
#: One disguise at a time: a sign in brackets, a spoken sign, a run of spelled digits, or one odd character.
_DISGUISE = re.compile(
    rf"{_SIGN}"
    rf"|(?P<digits>(?<![A-Za-z0-9]){_NUMBER_WORD}(?:[\s,.-]{{1,3}}{_NUMBER_WORD}){{7,}}(?![A-Za-z0-9]))"
    rf"|{_ODD}", re.IGNORECASE)
_WORD = "(?:" + "|".join(_DIGITS) + ")"
_OCTET = rf"(?:{_WORD}|[0-9]{{1,3}})(?:[\s-](?:{_WORD}|[0-9]{{1,3}})){{0,2}}"
_SPELLED_IP = rf"{_OCTET}(?:(?:{_DOT}|\s+dot\s+|\.){_OCTET}){{3}}(?![A-Za-z0-9])"
_GROUP = rf"(?:plus|{_WORD}|[0-9]++)"
#: The same with IP addresses of spelled digits, and runs in which only some digits are spelled.
_PARTLY = re.compile(
    rf"(?P<ip>(?<![A-Za-z0-9]){_SPELLED_IP})|{_SIGN}"
    rf"|(?P<partly>(?<![A-Za-z0-9]){_GROUP}(?:[\s,.()-]{{1,3}}(?!{_SPELLED_IP}){_GROUP})*(?![A-Za-z0-9]))"
    rf"|{_ODD}", re.IGNORECASE)
_GROUPS = re.compile(_GROUP, re.IGNORECASE)
_IP_PARTS = re.compile(rf"{_WORD}|[0-9]|dot|\.", re.IGNORECASE)
_NUMBER_WORDS = re.compile(_NUMBER_WORD, re.IGNORECASE)
#: Every disguise holds one of these, and few clean texts do; the first is sought in lower case.
_HINT = re.compile(rf"[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]|\sdot\s|\b(?:{'|'.join(_DIGITS)})[\s,.-]{{1,3}}{_NUMBER_WORD}\b"
                   rf"|[0-9][\s,.()-]{{1,3}}{_WORD}\b|\b{_WORD}[\s,.()-]{{1,3}}[0-9]")
_ODD_HINT = re.compile(rf"[{_INVISIBLE}Ͱ-ԯ٠-٩۰-۹‐-―−！-～\U0001d400-\U0001d7ff]")


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses: from each @ back over the characters allowed before it.

    Searching from the sign keeps long runs without one linear.
    """
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def find_plain(text: str) -> dict[str, list[Span]]:
    """Spans of each kind as the text stands, leftmost first, never overlapping within a kind."""
    spans = {kind: [] for kind in KINDS}
    spans["email"] = list(_emails(text))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans["card"].append(m.span())
    if "." in text:
        # Leading zeros don't count, however many there are.
        spans["ip"] = [m.span() for m in _IP.finditer(text)
                       if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    if "+" in text:
        spans["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def rewrite(text: str, disguise: re.Pattern = _DISGUISE) -> tuple[str, list[int], list[int], list[bool]]:
    """The text without disguises; for each character its source start, end, and whether it was rewritten."""
    out, starts, ends, changed = [], [], [], []

    def put(characters: str, start: int, end: int | None = None, new: bool = True) -> None:
        for i, c in enumerate(characters):
            out.append(c)
            starts.append(start if end is not None else start + i)
            ends.append(end if end is not None else start + i + 1)
            changed.append(new)

    at = 0
    for m in disguise.finditer(text):
        put(text[at:m.start()], at, new=False)
        at = m.end()
        if m.lastgroup == "at":
            put("@", *m.span())
        elif m.lastgroup == "dot":
            put(".", *m.span())
        elif m.lastgroup == "ip":
            for part in _IP_PARTS.finditer(text, *m.span()):
                put(_DIGITS.get(part[0].lower(), "." if len(part[0]) > 1 else part[0]), *part.span(), new=len(part[0]) > 1)
        elif m.lastgroup == "partly":
            groups = [*_GROUPS.finditer(text, *m.span())]
            if sum(len(g[0]) if g[0].isdigit() else 1 for g in groups) < 8 or all(g[0].isdigit() for g in groups):
                put(m[0], m.start(), new=False)
                continue
            for before, group in zip([None, *groups], groups):
                if group[0].isdigit():
                    # What stands between plain numbers stays, as it can tell them apart.
                    start = before.end() if before and before[0].isdigit() else group.start()
                    put(text[start:group.end()], start, new=False)
                else:
                    put(_DIGITS.get(group[0].lower(), "+"), *group.span())
        elif m.lastgroup == "digits":
            for word in _NUMBER_WORDS.finditer(text, *m.span()):
                put(_DIGITS.get(word[0].lower(), "+" if len(word[0]) > 1 else word[0]), *word.span())
        elif m["odd"] not in _INVISIBLE:
            c = unicodedata.normalize("NFKC", m["odd"]).translate(_LOOKALIKES)
            if unicodedata.category(c[0]) == "Nd":
                c = str(unicodedata.digit(c[0]))
            elif unicodedata.category(c[0]) == "Pd" or c == "−":
                c = "-"
            put(c, *m.span(), new=c != m["odd"])
    put(text[at:], at, new=False)
    return "".join(out), starts, ends, changed


def find_disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Further spans that only show once disguises are rewritten, at their place in ``text``.

    A span is left out where it touches a plain one, holds no rewritten
    character, or is cut from a longer word of another script.
    """
    spans = {kind: [] for kind in KINDS}
    hinted = _HINT.search(text.lower())
    if not (hinted or _ODD_HINT.search(text)):
        return spans
    taken = sorted(span for found in plain.values() for span in found)
    for disguise in (_DISGUISE, _PARTLY) if hinted else (_DISGUISE,):
        clear, starts, ends, changed = rewrite(text, disguise)
        new = []
        for kind, found in find_plain(clear).items():
            for a, b in found:
                start, end = starts[a], ends[b - 1]
                whole = not (start and text[start - 1].isalnum()) and not text[end:end + 1].isalnum()
                if whole and any(changed[a:b]) and not any(s < end and start < e for s, e in taken):
                    spans[kind].append((start, end))
                    new.append((start, end))
        taken += new
    return spans


def listed(spans: dict[str, list[Span]]) -> str:
    """``kind:start:end`` of all spans, by start and then by kind, joined by commas."""
    rows = sorted((start, i, end) for i, kind in enumerate(KINDS) for start, end in spans.get(kind, ()))
    return ",".join(f"{KINDS[i]}:{start}:{end}" for start, i, end in rows)


def detect(text: str) -> tuple:
    """Plain spans by kind, the plain list, and the list of all spans."""
    plain = find_plain(text)
    hidden = find_disguised(text, plain)
    return (*[len(plain[k]) for k in KINDS], sum(map(len, hidden.values())), listed(plain),
            listed({k: plain[k] + hidden[k] for k in KINDS}))


def mask(text: str) -> tuple[str, int]:
    """The text with each span, plain or disguised, replaced by its kind in angle brackets."""
    plain = find_plain(text)
    hidden = find_disguised(text, plain)
    out, at, n = [], 0, 0
    for start, i, end in sorted((s, i, e) for i, k in enumerate(KINDS) for s, e in plain[k] + hidden[k]):
        if start >= at:
            out += [text[at:start], f"<{KINDS[i]}>"]
            n += 1
        at = max(at, end)
    return "".join([*out, text[at:]]), n


_detect = per_text(detect, **{f"n_{k}": T.LongType() for k in KINDS}, n_disguised=T.LongType(),
                   plain_spans=T.StringType(), spans=T.StringType())
_mask = per_text(mask, text=T.StringType(), n=T.LongType())


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of plain identifiers per kind, ``n_disguised``, ``plain_spans`` and ``spans``.

    Spans count code points, end exclusive.  Null and empty texts have none;
    rows are handled one by one, so repeated rows agree; very long texts are
    searched whole; an empty table gives no rows; an input column with the name
    of a result column is replaced.
    """
    held = replace_columns(docs, {"_found": _detect(F.col(text))})
    names = [*(f"n_{k}" for k in KINDS), "n_disguised", "plain_spans", "spans"]
    return replace_columns(held, {name: F.col(f"_found.{name}") for name in names}).drop("_found")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with identifiers in ``text`` masked; null texts stay null, other columns as they are."""
    found = F.when(F.col(text).isNotNull(), _mask(F.col(text)).getField("text"))
    return docs.withColumn(text, found)
