"""Find personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Every kind has a pattern, a check of what the pattern found, and a score.  Kinds with a score of at least
``THRESHOLD`` are reported wherever they pass their check.  The others look like any number, so they are
reported only when a word that tells of them stands close by, which adds ``CONTEXT`` to the score.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.text_blocks import blocks

THRESHOLD, CONTEXT = 0.5, 0.3
#: Characters before and after a span in which telling words count.
BEFORE, AFTER = 48, 24

#: Length of an international bank account number in each country that issues them.
IBAN_LENGTHS = dict(
    AD=24, AE=23, AL=28, AT=20, AZ=28, BA=20, BE=16, BG=22, BH=22, BR=29, BY=28, CH=21, CR=22, CY=28, CZ=24, DE=22,
    DK=18, DO=28, EE=20, ES=24, FI=18, FO=18, FR=27, GB=22, GE=22, GI=23, GL=18, GR=27, GT=28, HR=21, HU=28, IE=22,
    IL=23, IS=26, IT=27, JO=30, KW=30, KZ=20, LB=28, LI=21, LT=20, LU=20, LV=21, MC=27, MD=24, ME=22, MK=19, MR=27,
    MT=31, MU=30, NL=18, NO=15, PK=24, PL=28, PS=29, PT=25, QA=29, RO=24, RS=22, SA=24, SE=24, SI=19, SK=24, SM=27,
    TN=24, TR=26, UA=29, XK=20)

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("._%+-" + string.ascii_letters + string.digits)


def digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their domains: a long run without an at sign is read only once."""
    done = 0
    for domain in DOMAIN.finditer(text):
        at = start = domain.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done


def small_parts(found: str) -> int | None:
    """An address of the internet protocol has parts of at most 255."""
    parts = [part.lstrip("0") for part in found.split(".")]
    return len(found) if all(len(part) < 4 and int(part or 0) < 256 for part in parts) else None


def luhn(found: str) -> int | None:
    """12 to 19 digits whose weighted sum is a multiple of ten."""
    numbers = digits(found)
    doubled = sum(2 * n - 9 * (n > 4) for n in numbers[-2::-2])
    return len(found) if 12 <= len(numbers) <= 19 and (doubled + sum(numbers[::-2])) % 10 == 0 else None


def dialled(found: str) -> int | None:
    return len(found) if 9 <= len(digits(found)) <= 15 else None


def bank_account(found: str) -> int | None:
    """An account number of its country's length with remainder 1 modulo 97; what follows it is cut off."""
    places = [i for i, c in enumerate(found) if c != " "]
    size = IBAN_LENGTHS.get(found[:2], len(places) + 1)
    if size > len(places) or places[size - 1] + 1 < len(found) and found[places[size - 1] + 1] != " ":
        return None
    compact = "".join(found[i] for i in places[:size])
    return places[size - 1] + 1 if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1 else None


def tax_number(found: str) -> int | None:
    """A Brazilian tax number: nine digits and two check digits, not all equal."""
    numbers = digits(found)
    for end in (9, 10):
        rest = sum(n * (end + 1 - i) for i, n in enumerate(numbers[:end])) * 10 % 11 % 10
        if rest != numbers[end]:
            return None
    return len(found) if len(set(numbers)) > 1 else None


class Kind(NamedTuple):
    """``check`` gives the length of the part of a match that is meant, or None."""

    pattern: str | None
    check: Callable[[str], int | None]
    score: float
    words: str


#: In the order that breaks ties between spans with one start.
KINDS = {
    "email": Kind(None, len, 0.9, "e-?mail|correo|contact"),
    "ip": Kind(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", small_parts, 0.6, "ip|host|server|address"),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9])+", luhn, 0.7, "card|cart[aã]o|tarjeta|carte|visa|mastercard"),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", dialled, 0.6, "phone|tel|telefone?|call|mobile|fax|whatsapp"),
    "iban": Kind(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}", bank_account, 0.8, "iban|bank|account"),
    "tax": Kind(r"(?<![0-9.-])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?![0-9])", tax_number, 0.8, "cpf|tax"),
    "social": Kind(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", len, 0.3, "ssn|social security"),
    "local_phone": Kind(r"(?<![0-9+-])(?:\([0-9]{2,3}\)\x20?)?[0-9]{3,5}-[0-9]{4}(?![0-9-])", len, 0.3,
                        "phone|tel|telefone?|call|mobile|fax|whatsapp"),
}
#: The kinds that need no telling word and no rarer format.
COMMON = ("email", "ip", "card", "phone")
PATTERNS = {name: re.compile(kind.pattern) for name, kind in KINDS.items() if kind.pattern}
TELLING = {name: re.compile(rf"(?i)(?<![^\W_])(?:{kind.words})(?![^\W_])") for name, kind in KINDS.items()}


def matches(name: str, text: str) -> Iterator[tuple[int, int]]:
    """Spans of one kind that pass its check, leftmost first; a match that fails is not tried again."""
    if name == "email":
        yield from emails(text)
        return
    for found in PATTERNS[name].finditer(text):
        size = KINDS[name].check(found[0])
        if size:
            yield found.start(), found.start() + size


def personal_spans(text: str) -> list[tuple[int, int, str, float]]:
    """``(start, end, kind, score)`` of what is reported, by start, then kind.

    A rarer kind gives way where it touches one of the common kinds.
    """
    found, taken = [], []
    for order, (name, kind) in enumerate(KINDS.items()):
        spans = list(matches(name, text))
        if name not in COMMON:
            spans = apart(spans, taken)
        for start, end in spans:
            near = text[max(0, start - BEFORE):start] + "\n" + text[end:end + AFTER]
            score = kind.score + (CONTEXT if TELLING[name].search(near) else 0.0)
            if score >= THRESHOLD:
                found.append((start, order, end, name, min(score, 1.0)))
                taken.append((start, end))
    return [(start, end, name, score) for start, _, end, name, score in sorted(found)]


def apart(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that touch none of the taken ones."""
    taken = sorted(taken)
    starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    return [(start, end) for start, end in spans if reached(starts, reach, end) <= start]


def reached(starts: list[int], reach: list[int], end: int) -> int:
    """How far the spans reach that begin before ``end``."""
    before = bisect_left(starts, end)
    return reach[before - 1] if before else 0


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, an array of (start, end, kind, score), for each row of ``docs``.

    Positions count code points, ends are exclusive.  Null and empty texts have no spans, repeated rows stay,
    other columns are ignored, and an empty table gives an empty result.  Texts are read whole,
    however long, in time that grows with their length.
    """
    def run(batches):
        for block in blocks(batches):
            found = [[dict(zip(("start", "end", "kind", "score"), span)) for span in personal_spans(text)]
                     for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, SPANS)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, found array<struct<start:int,end:int,kind:string,score:double>>")
