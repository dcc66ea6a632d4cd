"""Surrogates for personal data: same type and format, another value.

Detected entities are replaced by keyed pseudonyms.  Digits stay digits, letters
stay letters of the same script and case, and separators stay, so a surrogate
still looks like a phone number, card, address or token.  Names after a form of
address are replaced from lists of the same gender and script where they are in
them.  Other names change letter by letter, and given names also get an ending
of the title's gender.  Wherever a text names the same person again, with or
without the title, the same surrogate stands.

A surrogate is a keyed permutation of all values of its format.  Equal entities
therefore get equal surrogates in every document, and different entities
different ones, without a table of what was seen: each task decides alone, and a
lost task repeats its answer.  The permutation is applied again while its result
equals the original, breaks the type's own rules, or is a value kept for
another kind of surrogate.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airgrid.llm.tables import read_table

# The key, unless the session sets its own; Spark redacts settings with "secret" in their name.
KEY = b"airgrid surrogates"
KEY_SETTING = "spark.airgrid.surrogates.secret"
SLICE_ROWS = 1024

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Names are replaced after a form of address, which also tells the gender.
_TITLE = r"(?P<title>Mr|Mrs|Ms|Miss|Herr|Frau|Señor|Señora|Monsieur|Madame|Г-н|Г-жа|(?:Dr|Prof)(?=\.? [A-ZÀ-ÞА-Я]))"
_NAME_PART = r"(?:[-'’](?=[^\W\d_a-zа-я])[^\W\d_]+)*"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=token = \")[^\"\s]{8,}(?=\")|(?<=password=)\S{6,}"
    # Other settings hold ordinary words too, so their values need a digit.
    r"|(?<![A-Za-z])(?i:password|passwd|api[_-]?key|secret|token)(?: ?= ?|: ?)[\"']?(?P<value>(?=[^\s\"']*\d)[^\s\"']{8,})",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d.]*\d)"
    r"|(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){0,5}:)[0-9A-Fa-f]{1,4}(?![\w:])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
    # Without a country code: 212-555-0187, 01 23 45 67 89 and 030 1234567.
    r"|(?<![\w.+-])(?:\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}|0\d(?:[ .]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})(?![\w-]|\.\d)",
    "name": rf"(?<!\w){_TITLE}\.? (?P<name>[^\W\d_]+{_NAME_PART}(?: (?=[^\W\d_a-zа-я])[^\W\d_]+{_NAME_PART})?)",
}
FINDER = re.compile("|".join(f"(?P<{kind}_>{pattern})" for kind, pattern in PATTERNS.items()))
# A text without any of these characters or words has no entity.
HINT = re.compile(r"@|\d|password=|token = |AKIA|" + _TITLE.replace("?P<title>", "?:"))

# Given names by gender, in Latin and in Cyrillic script.
NAMES = {
    ("f", "latin"): "Alice Anna Carla Clara Diana Elena Emma Eva Grace Helena Ines Julia Laura Lena Lucia Maria Marta Nina Olga Paula Rosa Sara Sofia Teresa Vera".split(),
    ("m", "latin"): "Adam Albert Anton Bruno Carlos Daniel David Erik Felix Frank Georg Hugo Ivan Jan John Karl Leon Lucas Marco Martin Oscar Paul Peter Robert Thomas".split(),
    ("f", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Дмитрий Егор Иван Максим Олег Павел Юрий".split(),
}
_FEMALE = {"Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Г-жа"}
_GROUP = {name: group for group, names in NAMES.items() for name in names}

# Characters that stand in for each other.
ALPHABETS = [
    "0123456789", "bcdfghjklmnpqrstvwxyz", "aeiou", "BCDFGHJKLMNPQRSTVWXYZ", "AEIOU",
    "áéíóúàèìòùâêîôûäëïöü", "бвгджзйклмнпрстфхцчшщ", "аеиоуыэюя", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ", "АЕИОУЫЭЮЯ",
]
_PLACE = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}
_HEX, _UPPER_HEX = ({c: (digits, i) for i, c in enumerate(digits)} for digits in ("0123456789abcdef", "0123456789ABCDEF"))
_LETTERS = re.compile(r"[^\W\d_]+")
_SENTENCE_START = re.compile(r"(?:^|[.!?:\n])[\s\"'(]*$")


def _draw(key: bytes, *parts: object) -> int:
    return int.from_bytes(hmac.new(key, repr(parts).encode(), hashlib.sha256).digest()[:16], "big")


def permute(text: str, key: bytes, kind: str, alphabets: dict[str, tuple[str, int]] = _PLACE) -> str:
    """A keyed permutation of the texts of one format.

    Each half in turn moves its characters within their alphabets, by amounts
    drawn from the key and the other half.  Undoing the moves in reverse order
    gives the text back, so no two texts share a result.  The time grows in
    proportion to the text.
    """
    chars = list(text)
    shape = "".join(alphabets[c][0][0] if c in alphabets else c for c in chars)
    places = [i for i, c in enumerate(chars) if c in alphabets]
    halves = places[::2], places[1::2]
    for turn in range(6):
        moved, other = halves[turn % 2], halves[1 - turn % 2]
        seed = repr((key, kind, shape, turn, "".join(chars[i] for i in other))).encode()
        amounts = hashlib.shake_256(seed).digest(4 * len(moved))
        for n, i in enumerate(moved):
            alphabet, at = alphabets[chars[i]]
            chars[i] = alphabet[(at + int.from_bytes(amounts[4 * n : 4 * n + 4], "big")) % len(alphabet)]
    return "".join(chars)


def _walk(text: str, change: Callable[[str], str], allowed: Callable[[str], bool]) -> str:
    """Applies a permutation until the result is allowed.

    Repeating a permutation until it lands in a set that holds the start is a
    permutation of that set.
    """
    found = change(text)
    while found != text and not allowed(found):
        found = change(found)
    return found


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits) if d.isdigit()]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def _name(word: str, female: bool | None, key: bytes, given: bool) -> str:
    group = _GROUP.get(word)
    given = given and female is not None
    if group is None or given and (group[0] == "f") != female:
        changed = _walk(word, lambda w: permute(w, key, "name"), lambda w: w not in _GROUP) if group is None else permute(word, key, "given")
        # An added ending keeps different names different.
        endings = ("а", "ий") if re.search("[а-яё]", word) else ("ina", "us")
        return changed + endings[not female] if given else changed
    names = sorted(NAMES[group], key=lambda n: _draw(key, "order", n))
    return names[(names.index(word) + 1) % len(names)]


def _plain(word: str) -> str:
    """A name in capitals, as it is otherwise written."""
    return word.capitalize() if len(word) > 1 and word.isupper() else word


def _name_words(text: str, title: str | None, key: bytes) -> dict[str, str]:
    """The surrogate of each word of a name; the first of several is a given name."""
    words = [_plain(w) for w in _LETTERS.findall(text)]
    female = None if title in ("Dr", "Prof") else title in _FEMALE
    return {w: _name(w, female, key, i == 0 and " " in text) for i, w in reversed(list(enumerate(words)))}


def _renamed(text: str, known: dict[str, str]) -> str:
    """A name with the surrogates of its words, in capitals where it was."""
    return _LETTERS.sub(lambda m: known[m[0]] if m[0] == _plain(m[0]) else known[_plain(m[0])].upper(), text)


def surrogate(kind: str, text: str, key: bytes = KEY, title: str | None = None) -> str:
    """The replacement of one detected entity."""
    if kind == "name":
        return _renamed(text, _name_words(text, title, key))
    if kind == "email":
        # The last label stays: it is a country or a kind of organisation.
        body, dot, last = text.rpartition(".")
        return permute(body, key, kind) + dot + last
    if kind == "ip" and ":" in text:
        return permute(text, key, kind, _UPPER_HEX if text.upper() == text else _HEX)
    if kind == "ip":
        numbers = [int(n) for n in text.split(".")]
        for turn in range(3):
            for i in range(4):
                numbers[i] = (numbers[i] + _draw(key, kind, turn, i, numbers[:i], numbers[i + 1 :])) % 256
        return ".".join(map(str, numbers))
    if kind == "secret" and text.startswith("AKIA"):
        return "AKIA" + permute(text[4:], key, kind)
    if kind == "secret":
        # Hexadecimal digits stay hexadecimal, and no other secret becomes so.
        is_hex = lambda t: _HEX.keys() >= set(t)
        return permute(text, key, kind, _HEX) if is_hex(text) else _walk(
            text, lambda t: permute(t, key, kind), lambda t: not is_hex(t)
        )
    if kind == "phone" and text.startswith("+"):
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
        return code + permute(text[len(code) :], key, kind)
    if kind == "card":
        # Numbers with a valid check digit get valid ones, the others don't.
        return _walk(text, lambda t: permute(t, key, kind), lambda t: _luhn(t) == _luhn(text))
    return permute(text, key, kind)


def replace_in_text(text: str, key: bytes = KEY) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and (kind, start, length) of each in the new text."""
    if not HINT.search(text):
        return text, []
    found, known, doubtful = [], {}, set()
    for match in FINDER.finditer(text):
        kind = next(k for k in PATTERNS if match[f"{k}_"] is not None)
        start, end = match.span("name" if kind == "name" else "value" if match["value"] else 0)
        if kind == "name":
            # The first mention decides for the whole text.
            known = _name_words(text[start:end], match["title"], key) | known
            new = _renamed(text[start:end], known)
            if " " in text[start:end] and (first := _plain(_LETTERS.match(text, start)[0])) not in _GROUP:
                doubtful.add(first)
        else:
            new = surrogate(kind, text[start:end], key)
        found.append((start, end, kind, new))
    # Mentions without a title; initials and words in small letters may be anything.
    if names := [w for w in known if len(w) > 1 and not w[0].islower()]:
        taken, inside = [*found, (len(text), len(text), "", "")], 0
        one = f"(?:{'|'.join(re.escape(form) for w in names for form in {w: 0, w.upper(): 0})})"
        for match in re.finditer(rf"(?<!\w){one}(?:[ -]{one})*(?!\w)", text):
            while taken[inside][1] <= match.start() and inside < len(found):
                inside += 1
            # A sentence may start with a word like Will or Grant that is no name there.
            if match[0] in doubtful and _SENTENCE_START.search(text[max(0, match.start() - 8) : match.start()]):
                continue
            if match.end() <= taken[inside][0]:
                found.append((*match.span(), "name", _renamed(match[0], known)))
    parts, spans, at, size = [], [], 0, 0
    for start, end, kind, new in sorted(found):
        parts += [text[at:start], new]
        size += start - at
        spans.append((kind, size, len(new)))
        size += len(new)
        at = end
    return "".join([*parts, text[at:]]), spans


def _replace(key: bytes, text_col: str):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                docs = batch.slice(at, SLICE_ROWS)
                done = [(None, []) if t is None else replace_in_text(t, key) for t in docs.column(text_col).to_pylist()]
                spans = [[{"kind": k, "start": a, "length": n} for k, a, n in found] for _, found in done]
                columns = [pa.array([t for t, _ in done], pa.string()) if n == text_col else docs.column(n) for n in docs.schema.names]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], names=[*docs.schema.names, "entities"])

    return run


def replace_entities(docs: DataFrame, text_col: str = "text", key: bytes | None = None) -> DataFrame:
    """``docs`` with surrogates in the text, and ``entities``: kind, start and length of each.

    All other columns stay as they are; a column called ``entities`` is
    replaced.  Null texts stay null and have no entities.  Whoever knows the key
    can undo the replacements, so pass a secret one, or set
    ``spark.airgrid.surrogates.secret`` for the session.
    """
    key = key or docs.sparkSession.conf.get(KEY_SETTING, KEY.decode()).encode()
    docs = docs.drop("entities")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    schema = f"{fields}, entities array<struct<kind: string, start: int, length: int>>"
    return docs.mapInArrow(_replace(key, text_col), schema)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with surrogates, and what was replaced where."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_entities(docs)
