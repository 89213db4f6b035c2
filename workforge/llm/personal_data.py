"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust.

E-mail and IP addresses, card numbers and international phone numbers are always
reported once they pass their checks. Bank accounts need a valid checksum. Phone
numbers without a country code and US social security numbers look like many
other numbers, so they count only next to words that speak of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforge.llm.tables import read_table

#: Characters before and after a span in which its context words are looked for.
NEARBY = 40
#: A word that fits raises the score by so much; one that speaks against it lowers it.
CONTEXT = 0.3
#: Spans of kinds that are not certain count from this score.
LEAST_SCORE = 0.5
WORDS = re.compile(r"[a-z]+")


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The IBAN check: country and check digits go last, letters count from 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in text.split(".")))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_account(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod_97(account)


def _is_security_number(text: str) -> bool:
    return text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"


@dataclass(frozen=True)
class Kind:
    """A pattern, how its matches are confirmed, and which words near a match speak for or against it.

    A match can't begin behind one of the characters ``behind``, unless the
    match before ends there: this finds what the bare pattern finds from left
    to right, without trying every place of a long run.
    """

    name: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    certain: bool = False
    behind: str = ""
    needs: str = ""
    speaks_for: frozenset[str] = field(default_factory=frozenset)
    against: frozenset[str] = field(default_factory=frozenset)

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        bare, guarded = _compiled(self.pattern, self.behind)
        at = 0
        while found := bare.match(text, at) or guarded.search(text, at):
            at = found.end()
            if self.confirms(found[0]):
                yield found.span()

    def rated(self, text: str, start: int, end: int) -> float:
        around = set(WORDS.findall(f"{text[max(0, start - NEARBY) : start]} {text[end : end + NEARBY]}".lower()))
        score = self.score + CONTEXT * bool(around & self.speaks_for) - CONTEXT * bool(around & self.against)
        return min(1.0, max(0.0, score))


_patterns: dict[tuple[str, str], tuple[re.Pattern, re.Pattern]] = {}


def _compiled(pattern: str, behind: str) -> tuple[re.Pattern, re.Pattern]:
    if (pattern, behind) not in _patterns:
        guard = f"(?<![{behind}])" if behind else ""
        _patterns[pattern, behind] = re.compile(pattern), re.compile(guard + pattern)
    return _patterns[pattern, behind]


TELEPHONE = frozenset(("tel", "telephone", "phone", "call", "mobile", "fax", "cell", "telefon", "handy", "téléphone", "teléfono"))
KINDS = (
    Kind("email", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda text: True, 0.9, True, r"A-Za-z0-9._%+-", "@", frozenset(("mail", "email", "contact", "write"))),
    Kind("ip", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, 0.6, True, "0-9", ".", frozenset(("ip", "address", "host", "server", "login")), frozenset(("version", "release", "section", "chapter"))),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, True, "", "", frozenset(("card", "credit", "visa", "mastercard", "payment", "cvv", "expires")), frozenset(("isbn", "order", "tracking", "serial"))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(_digits(text)) <= 15, 0.8, True, "", "+", TELEPHONE),
    Kind("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _is_account, 0.9, False, "A-Za-z0-9", "", frozenset(("iban", "account", "bank", "konto"))),
    Kind("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _is_security_number, 0.3, False, "0-9-", "-", frozenset(("ssn", "social", "security"))),
    Kind("local_phone", r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", lambda text: True, 0.3, False, "0-9+.(-", "", TELEPHONE),
)
CERTAIN = [k.name for k in KINDS if k.certain]


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, score`` in order of start, then of ``KINDS``; offsets count characters, the end is exclusive.

    Kinds that are not certain are left out where they overlap with a certain one.
    """
    found: list[tuple[int, int, int, float]] = []
    for number, kind in enumerate(KINDS):
        if text and kind.needs in text:
            sure = [] if kind.certain else [(a, b) for a, k, b, _ in found if KINDS[k].certain]
            for start, end in kind.matches(text):
                score = kind.rated(text, start, end)
                if kind.certain or (score >= LEAST_SCORE and not any(a < end and start < b for a, b in sure)):
                    found.append((start, number, end, score))
    return [(KINDS[k].name, start, end, score) for start, k, end, score in sorted(found)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` of every row; spans are (kind, start, end, score). Null and empty texts have none, repeated rows the same."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(text.as_py())] for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, span)], names=["doc_id", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int,score:double>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many e-mail and IP addresses, card and phone numbers each document holds, and where all its personal data stands."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    certain = F.filter("spans", lambda s: s["kind"].isin(CERTAIN))
    return found.select("doc_id", *map(count, CERTAIN), F.sha2(_listed(certain).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
