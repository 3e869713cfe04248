"""Replace personal data with surrogates of the same type and format.

A surrogate is made by a keyed permutation of all strings with the entity's
format: digits stay digits, vowels vowels and consonants consonants of their
script, and separators stay.  So the same entity gets the same surrogate in
every document (coreference), and two entities never share one (distinctness),
without a table of all entities.  Given names are permuted among names of the
same gender and script.  Where a document names a person in full, the given or
family name alone is replaced there too, by the same word as in the full name.

A surrogate may still be the real entity of somebody else in the corpus.  Such
collisions are looked up, and these entities get surrogates by further keys
until each has one that is nobody's and no other entity's surrogate.
"""

from __future__ import annotations

import hashlib
import re
from datetime import date
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, reduce
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.given_names import GIVEN_NAMES
from retention_analytics.llm.tables import documents
from retention_analytics.storage import written

# What characters of an entity may turn into: others of the same row.
_CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
_CLASS = {c: row for row in _CLASSES for c in row}

_CAPITAL = "".join(c for c in map(chr, range(0x530)) if c.isupper())
_CAPITALISED = rf"(?=[{_CAPITAL}])[^\W\d_]+(?:[-'’](?=[{_CAPITAL}])[^\W\d_]+)*"
_NAME = re.compile(rf"\b{_CAPITALISED}")
_PARTICLES = "van von der den de di da do dos del della du la le zu bin ibn al".split()
_MONTHS = "january february march april may june july august september october november december".split()
_MONTH = rf"(?i:{'|'.join(_MONTHS)})"
# Ways to write a date: what finds it, the order of year, month and day in it, and how to write another.
_DATES = (
    (r"(\d{4})-(\d\d)-(\d\d)", "ymd", "{y}-{m:02}-{d:02}"),
    (r"(\d\d?)/(\d\d?)/(\d{4})", "dmy", "{d:02}/{m:02}/{y}"),
    (r"(\d\d?)\.(\d\d?)\.(\d{4})", "dmy", "{d:02}.{m:02}.{y}"),
    (rf"(\d\d?) ({_MONTH}) (\d{{4}})", "dmy", "{d} {month} {y}"),
    (rf"({_MONTH}) (\d\d?), (\d{{4}})", "mdy", "{month} {d}, {y}"),
)
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 73_000
_STREETS = "Street St Road Rd Avenue Ave Lane Ln Drive Boulevard Blvd Court Square Place Terrace Way".split()
_PATTERNS = {
    "birth": re.compile(
        r"(?i:\b(?:born(?: on)?|date of birth|birth ?date|birthday|dob)\b[\"']?\s*[:=]?\s*[\"']?)"
        rf"({'|'.join(re.sub(r'[(](?![?])', '(?:', pattern) for pattern, _, _ in _DATES)})(?!\w)"
    ),
    "street": re.compile(rf"\b[1-9]\d{{0,4}}[a-z]?(?: {_CAPITALISED}){{1,3}}? (?:{'|'.join(_STREETS)})\b"),
    "ipv6": re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
    "email": re.compile(r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.(?=[A-Za-z]{2,})"),
    "secret": re.compile(
        r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\b[\"']?\s*[:=]\s*[\"']?)([^\s\"',;]{6,})"
    ),
    "address": re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"),
    "number": re.compile(r"(?<![\w.,])(?:\+|\(|\+\()?\d(?:[ ().-]{0,2}\d){8,18}(?!\w|[.,]\d)"),
    "account": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
}
_SECRET_WORD = re.compile(r"(?i)passw|pwd|secret|token|key")
_BIRTH_WORD = re.compile(r"(?i)born|birth|dob")
_HEX_GROUPS = re.compile(r":(?:[0-9A-Fa-f]{1,4}:){3}|::")
_DIGITS = re.compile(r"\d.{0,3}\d")

# Further given names: (gender, script, names).
MoreNames = tuple[tuple[str, str, tuple[str, ...]], ...]


@lru_cache(maxsize=8)
def _given_names(more: MoreNames) -> tuple[dict[str, list[str]], re.Pattern]:
    """For every given name in lower case, the names it may turn into; and what finds people by them."""
    groups = {group: names.split() for group, names in GIVEN_NAMES.items()}
    for gender, script, names in more:
        groups[gender, script] = [*groups.get((gender, script), []), *names]
    known: dict[str, list[str]] = {}
    starts: dict[str, list[str]] = {}
    for names in groups.values():
        own: list[str] = []
        for name in names:
            if name.lower() not in known:
                known[name.lower()] = own
                own.append(name.lower())
                starts.setdefault(name[:2], []).append(re.escape(name[2:]))
    # Alternatives are grouped by their first letters, as each is tried in turn, and begin with
    # a letter rather than a word boundary, so that a search skips all other characters.
    given = "|".join(
        rf"{start[0]}(?<=\b{start[0]}){re.escape(start[1:])}(?:{'|'.join(ends)})" for start, ends in starts.items()
    )
    person = (
        rf"(?:{given})(?:-(?:{given}))*(?: (?:{given}|[{_CAPITAL}]\.)(?= ))*"
        rf"(?: (?:{'|'.join(_PARTICLES)})(?= ))* {_CAPITALISED}"
    )
    return known, re.compile(person)


def _written_date(text: str) -> tuple[date, str] | None:
    """A date and how it is written; None if there is no such day from 1900 on.  Day goes before month in 3/4/2001."""
    for pattern, order, form in _DATES:
        if m := re.fullmatch(pattern, text):
            part = dict(zip(order, m.groups(), strict=True))
            month = part["m"].lower()
            try:
                day = date(int(part["y"]), _MONTHS.index(month) + 1 if month in _MONTHS else int(month), int(part["d"]))
            except ValueError:
                return None
            return (day, form) if 0 <= day.toordinal() - _FIRST_DAY < _DAYS else None
    return None


def _hex_groups(text: str) -> list[int] | None:
    """The eight groups of an IPv6 address; None for times, scopes in code and addresses of no one host."""
    try:
        number = int(IPv6Address(text))
    except AddressValueError:
        return None
    groups = [number >> s & 0xFFFF for s in range(112, -1, -16)]
    return groups if sum(g > 0 for g in groups) > 1 and re.search(r"\d", text) else None


def _exists(kind: str, value: str) -> bool:
    """Whether what looks like a date or an IPv6 address is one."""
    if kind == "birth":
        return _written_date(value) is not None
    return kind != "ipv6" or _hex_groups(value) is not None


def find_entities(text: str, more_names: MoreNames = ()) -> list[tuple[int, int, str]]:
    """(begin, end, kind) of personal data in the text, in order and apart from each other."""
    kinds = []
    if "@" in text:
        kinds.append("email")
    digits = _DIGITS.search(text)
    if "=" in text or ":" in text:
        kinds += ["secret"] * bool(_SECRET_WORD.search(text))
    if _HEX_GROUPS.search(text):
        kinds.append("ipv6")
    if digits:
        kinds += ["birth"] * bool(_BIRTH_WORD.search(text)) + ["address", "account", "number"]
    kinds += ["street", "person"]
    patterns = _PATTERNS | {"person": _given_names(more_names)[1]}
    found: list[tuple[int, int, str]] = []
    for kind in kinds:
        for m in patterns[kind].finditer(text):
            begin, end = m.span(1) if kind in ("secret", "birth") else m.span()
            if _exists(kind, text[begin:end]) and all(end <= a or b <= begin for a, b, _ in found):
                found.append((begin, end, kind))
    return sorted(found)


def find_mentions(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str, int]]:
    """Where one name of a found person stands alone: (begin, end, full name, which of its words).

    A family name that the text also has as a word in lower case is left alone.
    """
    people = [text[begin:end] for begin, end, kind in found if kind == "person"]
    if not people:
        return []
    plain, names = set(text.split()), {}
    for person in people:
        for n, word in enumerate(person.split(" ")):
            if _NAME.fullmatch(word) and (n == 0 or word.lower() not in plain):
                names.setdefault(word, (person, n))
    begins, mentions = [begin for begin, _, _ in found], []
    for m in _NAME.finditer(text):
        if m[0] in names:
            k = bisect_right(begins, m.start())
            if (not k or found[k - 1][1] <= m.start()) and (k == len(found) or m.end() <= begins[k]):
                mentions.append((*m.span(), *names[m[0]]))
    return mentions


def entity_key(kind: str, value: str) -> str:
    """Writings of one entity: case and, in numbers, separators make no difference."""
    if kind in ("number", "account"):
        return f"{kind}:{re.sub(r'[^0-9A-Za-z]', '', value).lower()}"
    if kind == "birth":
        return f"{kind}:{_written_date(value)[0]}"
    if kind == "ipv6":
        return f"{kind}:{IPv6Address(value)}"
    return f"{kind}:{value if kind == 'secret' else value.lower()}"


def _permuted(value: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of range(size): Feistel rounds over two halves, again until the result is in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for n in range(6):
            data = f"{label}:{n}:{right:x}".encode()
            digest = hashlib.blake2b(data, key=key, digest_size=64).digest()
            while len(digest) * 8 < half:
                digest += hashlib.blake2b(digest, key=key, digest_size=64).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = (left << half) | right
        if value < size:
            return value


def _same_format(text: str, key: bytes, label: str) -> str:
    """Another string of the text's format; characters in no class stay."""
    places = [(i, _CLASS[c]) for i, c in enumerate(text) if c in _CLASS]
    value, size = 0, 1
    for i, row in places:
        value, size = value * len(row) + row.index(text[i]), size * len(row)
    if size < 2:
        return text
    shape = "".join(row[0] if c in _CLASS and (row := _CLASS[c]) else c for c in text)
    value = _permuted(value, size, key, f"{label}:{shape}")
    out = list(text)
    for i, row in reversed(places):
        value, digit = divmod(value, len(row))
        out[i] = row[digit]
    return "".join(out)


def _check_digit(digits: str) -> str:
    """Luhn's check digit for a card number without it."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


@lru_cache(maxsize=100_000)
def surrogate_key(entity: str, key: bytes, more_names: MoreNames = ()) -> str:
    """The surrogate's ``entity_key`` for an entity's."""
    kind, value = entity.split(":", 1)
    if kind == "address":
        number = 0
        for part in value.split("."):
            number = number * 256 + min(int(part), 255)
        number = _permuted(number, 1 << 32, key, kind)
        return f"{kind}:{'.'.join(str(number >> s & 255) for s in (24, 16, 8, 0))}"
    if kind == "birth":
        day = date.fromisoformat(value).toordinal() - _FIRST_DAY
        return f"{kind}:{date.fromordinal(_FIRST_DAY + _permuted(day, _DAYS, key, kind))}"
    if kind == "ipv6":
        # Groups of zeros stay, so the address can be written as briefly.
        groups, number = _hex_groups(value), 0
        own = [g for g in groups if g]
        for g in own:
            number = number * 0xFFFF + g - 1
        number = _permuted(number, 0xFFFF ** len(own), key, f"{kind}:{[g > 0 for g in groups]}")
        for i in reversed(range(8)):
            if groups[i]:
                number, g = divmod(number, 0xFFFF)
                groups[i] = g + 1
        return f"{kind}:{IPv6Address(':'.join(f'{g:x}' for g in groups))}"
    if kind == "street":
        # The kind of street stays, and house numbers don't begin with 0.
        name, street = value.rsplit(" ", 1)
        return f"{kind}:{name[0]}{_same_format(name[1:], key, f'{kind}:{name[0]}:{street}')} {street}"
    if kind == "person":
        given, *rest = value.split(" ")
        known, parts = _given_names(more_names)[0], []
        for part in given.split("-"):
            names = known[part]
            parts.append(names[_permuted(names.index(part), len(names), key, "given:" + names[0])])
        rest = [w if w in _PARTICLES else _same_format(w, key, kind) for w in rest]
        return f"{kind}:{' '.join(['-'.join(parts), *rest])}"
    if kind == "number":
        # The first digit tells the country or the card's network.
        if 13 <= len(value) <= 19 and _check_digit(value[:-1]) == value[-1]:
            body = value[0] + _same_format(value[1:-1], key, f"card:{value[0]}")
            return f"{kind}:{body}{_check_digit(body)}"
        return f"{kind}:{value[0]}{_same_format(value[1:], key, f'{kind}:{value[0]}')}"
    if kind == "secret":
        if re.fullmatch("[0-9a-f]+", value):
            size = 16 ** len(value)
            return f"{kind}:{_permuted(int(value, 16), size, key, f'hex:{len(value)}'):0{len(value)}x}"
        # Secrets tell upper from lower case.
        upper = "".join("1" if c.isupper() else "0" for c in value)
        changed = _same_format(value.lower(), key, f"{kind}:{upper}")
        return f"{kind}:{''.join(c.upper() if u == '1' else c for c, u in zip(changed, upper, strict=True))}"
    return f"{kind}:{_same_format(value, key, kind)}"


def _written_like(surrogate: str, original: str, kind: str) -> str:
    """The surrogate with the original's separators and capitals."""
    value = surrogate.split(":", 1)[1]
    if kind in ("number", "account"):
        rest = iter(value)
        value = "".join(next(rest) if c.isascii() and c.isalnum() else c for c in original)
    if kind == "birth":
        day = date.fromisoformat(value)
        month = _MONTHS[day.month - 1].capitalize()
        return _written_date(original)[1].format(y=day.year, m=day.month, d=day.day, month=month)
    if kind == "ipv6":
        value = IPv6Address(value).exploded if len(original) == 39 else value
        return value.upper() if original.isupper() else value
    if kind == "secret" or original.islower():
        return value
    if kind == "person":
        given, *rest = value.split(" ")
        words = ["-".join(p.capitalize() for p in given.split("-"))]
        for word, like in zip(rest, original.split(" ")[1:], strict=True):
            words.append("".join(c.upper() if like[i : i + 1].isupper() else c for i, c in enumerate(word)))
        return " ".join(words)
    if len(value) != len(original):
        return value
    return "".join(c.upper() if o.isupper() else c for c, o in zip(value, original, strict=True))


def _entities(key: bytes, more_names: MoreNames):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("entity", pa.string()), ("surrogate", pa.string())])
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = {entity_key(k, text[a:b]) for a, b, k in find_entities(text, more_names)}
                rows += [{"doc_id": doc, "entity": e, "surrogate": surrogate_key(e, key, more_names)} for e in sorted(found)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return find


def _replace(key: bytes, more_names: MoreNames):
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column("text").to_pylist(), []
            for n, (text, other) in enumerate(zip(texts, batch.column("others").to_pylist(), strict=True)):
                found = find_entities(text, more_names) if text else []
                if not found:
                    counts.append(0)
                    continue
                instead = {x["entity"]: x["surrogate"] for x in other or []}

                def surrogate(kind: str, value: str, instead: dict[str, str] = instead) -> str:
                    entity = entity_key(kind, value)
                    return _written_like(instead.get(entity) or surrogate_key(entity, key, more_names), value, kind)

                places = [(begin, end, surrogate(kind, text[begin:end])) for begin, end, kind in found]
                for begin, end, person, word in find_mentions(text, found):
                    places.append((begin, end, surrogate("person", person).split(" ")[word]))
                counts.append(len(places))
                parts, at = [], 0
                for begin, end, new in sorted(places):
                    parts += [text[at:begin], new]
                    at = end
                texts[n] = "".join(parts) + text[at:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), batch.column("row"), pa.array(counts, pa.int64())],
                ["text", "row", "n_entities"],
            )

    return replace


def another_surrogate(entity: str, key: bytes, attempt: int, more_names: MoreNames = ()) -> str:
    """A surrogate by a further key; after every eight attempts it may be a letter longer."""
    kind, value = entity.split(":", 1)
    more = "e" * (attempt // 8)
    if kind == "email":
        value = value.replace("@", f"{more}@")
    elif kind in ("person", "secret"):
        value += more
    return surrogate_key(f"{kind}:{value}", hashlib.blake2b(f"{attempt}".encode(), key=key).digest(), more_names)


def collisions(entities: DataFrame, key: bytes, more_names: MoreNames = ()) -> DataFrame:
    """Entities whose surrogate is taken, with one that is free: entity, surrogate.

    Taken means that it is an entity of the corpus, or another one's surrogate.
    """
    known = written(entities.select("entity", "surrogate").distinct(), "known-entities")
    own = known.select(F.col("entity").alias("surrogate"))
    owners = known.groupBy("surrogate").agg(F.min("entity").alias("owner"))
    shared = known.join(owners, "surrogate").where("entity <> owner").select("entity")
    open_ones = written(known.join(own, "surrogate", "left_semi").select("entity").union(shared).distinct(), "clashes")
    taken, solved, attempt = own.union(known.select("surrogate")), [], 0
    while open_ones.head(1):
        attempt += 1
        again = F.udf(lambda e, n=attempt: another_surrogate(e, key, n, more_names), "string")
        tried = written(open_ones.select("entity", again("entity").alias("surrogate")), "further-surrogates")
        free = tried.join(taken, "surrogate", "left_anti").groupBy("surrogate").agg(F.min("entity").alias("entity"))
        solved.append(written(free.select("entity", "surrogate"), "free-surrogates"))
        taken = taken.union(solved[-1].select("surrogate"))
        open_ones = written(open_ones.join(solved[-1], "entity", "left_anti"), "clashes")
    return reduce(DataFrame.union, solved) if solved else known.limit(0)


def with_surrogates(
    docs: DataFrame, key: bytes, given_names: Mapping[tuple[str, str], Iterable[str]] | None = None
) -> DataFrame:
    """Every document with its personal data replaced, and how many places that were (n_entities).

    ``docs`` has doc_id and text; its other columns stay as they are.  E-mail, IP and street addresses, phone, card and
    account numbers, dates of birth, passwords and tokens, and names that begin with a known
    given name are replaced, the latter also where one of their words stands alone
    in the same document; all other text stays as it is.  ``given_names`` adds to
    the known ones, by gender and script as in ``GIVEN_NAMES``.  A null text stays
    null.  ``key`` (up to 64 bytes) is secret: who has it can undo the mapping.
    Rows that share a doc_id are each replaced; collisions are not looked up for
    rows without one.
    """
    more_names = tuple((*group, tuple(names)) for group, names in (given_names or {}).items())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.where("text is not null").mapInArrow(_entities(key, more_names), "doc_id long, entity string, surrogate string")
    found = written(found, "entities")
    others = found.select("doc_id", "entity").distinct().join(collisions(found, key, more_names), "entity")
    others = written(
        others.groupBy("doc_id").agg(F.collect_list(F.struct("entity", "surrogate")).alias("others")), "other-surrogates"
    )
    rest = F.struct(*(c for c in docs.columns if c != "text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", rest.alias("row"))
    rows = rows.join(others, "doc_id", "left").select("text", "row", "others")
    types = f"text string, row {rows.schema['row'].dataType.simpleString()}, n_entities long"
    replaced = rows.mapInArrow(_replace(key, more_names), types)
    kept = (F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_entities")
    return replaced.select(*kept, "n_entities")


def surrogate_report(spark: SparkSession, tables_dir: str, key: bytes = b"example key, set your own") -> DataFrame:
    """The corpus with personal data replaced."""
    return with_surrogates(documents(spark, tables_dir), key)
