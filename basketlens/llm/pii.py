"""Personal data in texts, plain or disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found by their
form. Disguised ones are found after a chain of transducers has undone the
disguise: look-alike letters, spelled-out digits, and words for ``@`` and ``.``.
Each transducer keeps, for every character it writes, the source characters it
came from, so every span found is a span of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketlens.session import ship_package
from basketlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive repeats and the look-behind keep these linear on long runs of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    doubled = "0246813579"
    return sum(int(d) if k % 2 == 0 else int(doubled[int(d)]) for k, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every match has one ``@``, so the text is searched from ``@`` to ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT.findall(found)) <= 15


_NUMBERS: tuple[tuple[int, re.Pattern, Callable[[str], bool]], ...] = ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone))


def plain_spans(text: str) -> list[Span]:
    """Spans of undisguised personal data, by start and kind."""
    spans = [Span(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        spans += [Span(m.start(), kind, m.end()) for kind, form, valid in _NUMBERS for m in form.finditer(text) if valid(m[0])]
    return sorted(spans)


class View(NamedTuple):
    """A rewritten text; character k comes from source characters starts[k] to ends[k]."""

    text: str
    starts: list[int]
    ends: list[int]


def rewrite(view: View, found: re.Pattern | Iterable[re.Match], written: Callable[[re.Match], str]) -> View:
    """Replace each match; all characters written for it come from the whole match."""
    parts, starts, ends, at = [], [], [], 0
    for m in found.finditer(view.text) if isinstance(found, re.Pattern) else found:
        new = written(m)
        parts += [view.text[at : m.start()], new]
        starts += view.starts[at : m.start()] + [view.starts[m.start()]] * len(new)
        ends += view.ends[at : m.start()] + [view.ends[m.end() - 1]] * len(new)
        at = m.end()
    return View("".join([*parts, view.text[at:]]), starts + view.starts[at:], ends + view.ends[at:])


# Letters of other scripts that look like the Latin letter below them.
_LOOKALIKES = str.maketrans(
    "авеікмнорсѕтухјԁԛԝАВЕІКМНОРСЅТУХЈαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeikmhopcstyxjdqwABEIKMHOPCSTYXJaeikvoptuxABEZHIKMNOPTYX",
) | {0xFF01 + k: 0x21 + k for k in range(94)}
_LOOKALIKE = re.compile("[Ͱ-ϿЀ-ԯ！-～]")

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_WORDS = "|".join(DIGIT_WORDS)
#: Four or more digits in a row, spelled out or written singly.
_SPELLED = re.compile(rf"\b(?:{_WORDS}|\d)(?:[ ,-]{{1,2}}(?:{_WORDS}|\d)){{3,}}\b", re.I)
_SPELLED_ONE = re.compile(rf"{_WORDS}|\d", re.I)
_SPELLED_PART = rf"(?:\d{{2,}}|(?:{_WORDS}|\d)(?: (?:{_WORDS}|\d)){{0,2}})"
#: Numbers with spoken dots between them, each in figures or as up to three digits.
_SPELLED_DOTS = re.compile(rf"\b{_SPELLED_PART}(?:(?: (?:dot|point) |\.){_SPELLED_PART})+\b", re.I)
_SPOKEN_DOT = re.compile(r" (?:dot|point) ", re.I)
_PLUS = re.compile(r"\bplus\s+(?=\d)", re.I)

_BRACKET_AT = re.compile(r"(?<!\s)\s*+[(\[{<]\s*(?:at|@)\s*[)\]}>]\s*", re.I)
_BRACKET_DOT = re.compile(r"(?<!\s)\s*+[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*", re.I)
# Endings of host names: the longer common ones and all country codes. Plain "at" and "dot" count only before one of these.
_ENDINGS = "|".join(
    "com org net edu gov mil int info biz name pro app dev xyz online site shop store tech cloud blog email mobi museum travel jobs coop aero asia cat example test invalid "
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz "
    "de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it "
    "je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz "
    "na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz "
    "tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw".split()
)
#: Words with dots between them, some of them spoken.
_DOTTED = re.compile(r"[a-z0-9-]++(?:(?: dot |\.)[a-z0-9-]++)++", re.I)
#: A spoken dot; "the dot in the corner" names no host.
_WORD_DOT = re.compile(r"(?<=[a-z0-9])(?<!\bthe) dot ", re.I)
_HOST_END = re.compile(rf"(?: dot |\.)(?:{_ENDINGS})\b", re.I)
_WORD_AT = re.compile(r"(?<=[a-z0-9]) at (?=[a-z0-9-]+(?:\.[a-z0-9-]+)+)", re.I)


def _host_dots(text: str) -> Iterator[re.Match]:
    """Spoken dots with an ending of host names behind them in the same run of dotted words."""
    for run in _DOTTED.finditer(text):
        last = max((m.start() for m in _HOST_END.finditer(text, run.start(), run.end())), default=-1)
        yield from (m for m in _WORD_DOT.finditer(text, run.start(), run.end()) if m.start() <= last)


def _digits(spelled: str) -> str:
    return "".join(DIGIT_WORDS.get(w.lower(), w) for w in _SPELLED_ONE.findall(spelled))


def undisguise(text: str) -> View | None:
    """The text with disguises undone, or None if it shows no sign of any."""
    places = list(range(len(text) + 1))
    view = View(text, places[:-1], places[1:])
    if not text.isascii() and _LOOKALIKE.search(text):
        view = view._replace(text=text.translate(_LOOKALIKES))
    low = view.text.lower()
    if " dot " in low or " point " in low:
        view = rewrite(view, _SPELLED_DOTS, lambda m: ".".join(_digits(part) for part in _SPOKEN_DOT.sub(".", m[0]).split(".")))
    if any(word in low for word in DIGIT_WORDS):
        view = rewrite(view, _SPELLED, lambda m: _digits(m[0]))
    if "plus" in low:
        view = rewrite(view, _PLUS, lambda m: "+")
    if re.search(r"[(\[{<]\s*(?:at|dot|@|\.)\s*[)\]}>]| dot ", low):
        view = rewrite(view, _BRACKET_AT, lambda m: "@")
        view = rewrite(view, _BRACKET_DOT, lambda m: ".")
        dotted = rewrite(view, _host_dots(view.text), lambda m: ".")
        # "look at example.com" is no address; "look at example dot com" hides one.
        view = rewrite(dotted, _WORD_AT, lambda m: "@") if dotted.text != view.text else view
    return view if view.text != text else None


# Numbers that a longer run of digits swallowed: written closed up, or as a national phone number.
_CLOSED_CARD = re.compile(r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:([ -])[0-9]{4})(?:\1[0-9]{4}){2})(?![0-9])")
_CLOSED_PHONE = re.compile(r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?(?:[ -]?[0-9]{2,4}){2,3}(?![0-9])")


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and those together with what the transducers and run splitting add.

    A span is added if it reaches beyond the others of its kind, so a plain
    fragment of a disguised address stands beside the whole address.
    """
    plain = plain_spans(text)
    added = []
    if _DIGIT.search(text):
        added += [Span(m.start(), 2, m.end()) for m in _CLOSED_CARD.finditer(text) if _is_card(m[0])]
        added += [Span(m.start(), 3, m.end()) for m in _CLOSED_PHONE.finditer(text) if _is_phone(m[0])]
    view = undisguise(text)
    if view:
        for start, kind, end in plain_spans(view.text):
            span = Span(view.starts[start], kind, view.ends[end - 1])
            if text[span.start : span.end] != view.text[start:end]:
                added.append(span)
    kept, reached = [], [-1] * len(KINDS)
    # Plain spans come first among equals.
    for start, end, is_added, kind in sorted((s.start, -s.end, s_added, s.kind) for s_added, spans in enumerate((plain, added)) for s in spans):
        if not is_added or -end > reached[kind]:
            kept.append(Span(start, kind, -end))
            reached[kind] = max(reached[kind], -end)
    return plain, sorted(kept)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def redact(text: str, spans: list[Span]) -> str:
    """Replace every span by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans", "n_added"]
    for batch in batches:
        columns: list[list] = [[] for _ in names[1:]]
        for text in batch.column(1):
            plain, spans = all_spans(text.as_py() or "")
            counts = [sum(s.kind == k for s in plain) for k in range(4)]
            for column, value in zip(columns, [*counts, hashlib.sha256(written(plain).encode()).hexdigest(), written(spans), len(spans) - len(plain)]):
                column.append(value)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]], names)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per row of ``docs`` (doc_id, text).

    The counts and ``base_sha256`` cover plain data; ``spans`` lists all spans as
    kind:start:end in code points, and ``n_added`` counts those beyond the plain
    ones. A null text is empty; repeated rows are all returned.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"
    return docs.select("doc_id", "text").mapInArrow(_find, schema)


def _redact(batches: Iterator[pa.RecordBatch], text_at: int, chars_at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if (t := x.as_py()) is None else redact(t, all_spans(t)[1]) for x in batch.column(text_at)]
        columns = list(batch.columns)
        columns[text_at] = pa.array(texts, columns[text_at].type)
        if chars_at >= 0:
            columns[chars_at] = pa.array([None if t is None else len(t) for t in texts], columns[chars_at].type)
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_chars``, if there, recounted."""
    ship_package(docs.sparkSession)
    text_at, chars_at = docs.columns.index("text"), docs.columns.index("n_chars") if "n_chars" in docs.columns else -1
    return docs.mapInArrow(lambda batches: _redact(batches, text_at, chars_at), docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents of a data folder."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
