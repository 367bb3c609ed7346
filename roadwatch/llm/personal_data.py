"""Personal data in texts: patterns propose, checks confirm, words nearby decide.

Each kind has a pattern that proposes spans and a check that drops impossible ones: the
Luhn sum of card numbers, the remainder by 97 of account numbers, the range of address
parts.  A span that passes scores what its kind is worth alone, and more if a word that
goes with the kind stands near it.  Spans with a high enough score are reported.

Patterns take one sign first, which lets the search skip quickly, and then look back to see
that no run of such signs began earlier.  They never give back what they took, so the
longest texts without a blank are still read in one sweep.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.tables import read_table

LEAST_SCORE = 0.5
#: A word near a span adds this to its score.
CONTEXT_SCORE = 0.4
#: Code points before and behind a span in which such words count.
BEFORE, BEHIND = 40, 20
ROWS = 500

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

SECRET_SIGNS = 20
KEY_RUN = re.compile(rf"[A-Za-z0-9_+/-](?<![A-Za-z0-9_+/-].)[A-Za-z0-9_+/-]{{{SECRET_SIGNS - 1},}}+")


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def iban_valid(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    account = account.replace(" ", "")
    return int("".join(str(int(sign, 36)) for sign in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn_valid(digits)


def _address(text: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in text.split(".")]
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def _social_number(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _secret(text: str) -> bool:
    """Random keys mix digits and letters, and repeat few signs."""
    return any(map(str.isdigit, text)) and any(map(str.isalpha, text)) and len(set(text)) >= 8


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; none shares a sign with the one before."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _long_runs(text: str) -> Iterator[tuple[int, int]]:
    """Runs of at least ``SECRET_SIGNS`` letters, digits and signs of encoded keys."""
    if max(map(len, text.split()), default=0) >= SECRET_SIGNS:
        yield from (m.span() for m in KEY_RUN.finditer(text))


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


@dataclass(frozen=True)
class Kind:
    """What proposes spans of a kind, what confirms them, their score, and words that go with them."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: re.Pattern | None = None


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"(?i)(?<![^\W_])(?:{'|'.join(words)})(?![^\W_])")


#: Kinds that are reported wherever they are confirmed.
BASE_KINDS = (
    Kind("email", _emails, lambda text: True, 1.0),
    Kind("ip", _matches(r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"), _address, 1.0),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9])++"), _card, 1.0),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda text: 10 <= len(_digits(text)) <= 15, 1.0),
)
#: Kinds that give way to those before them; the ones below the least score need a word nearby.
FURTHER_KINDS = (
    Kind("iban", _matches(r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+"
                          r"(?: [A-Z0-9]{1,3})?+)(?![A-Za-z0-9])"), iban_valid, 0.9),
    Kind("secret", _long_runs, _secret, 0.2,
         _words("token", "secret", "password", "passwd", "api[ _-]?key", "access[ _-]?key",
                "private[ _-]?key", "bearer", "credentials?")),
    Kind("social_number", _matches(r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"), _social_number, 0.3,
         _words("ssn", "social security")),
    Kind("local_phone", _matches(r"(?:[0-9](?<![0-9+(-].)[0-9]{2}[ .-]|\((?<![0-9+(-].)[0-9]{3}\) ?)[0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
         lambda text: True, 0.3, _words("phone", "telephone", "tel", "call", "fax", "mobile", "cell")),
    Kind("birth_date", _matches(r"[0-9](?<![0-9./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})"
                                r"(?![0-9/-])"),
         lambda text: True, 0.2, _words("born", "birth", "birthday", "birthdate", "dob")),
)


def _scored(kind: Kind, text: str) -> Iterator[tuple[int, int, str, float]]:
    for start, end in kind.propose(text):
        if kind.confirm(text[start:end]):
            near = kind.context and (kind.context.search(text[max(0, start - BEFORE):start])
                                     or kind.context.search(text[end:end + BEHIND]))
            yield start, end, kind.name, min(1.0, kind.score + CONTEXT_SCORE) if near else kind.score


def personal_spans(text: str, least_score: float = LEAST_SCORE) -> list[tuple[int, int, str, float]]:
    """Start, end, kind and score of the personal data in ``text``, by start and then kind.

    Spans of the base kinds may overlap each other.  Others are left out where they
    touch a span of an earlier kind.
    """
    found = [span for kind in BASE_KINDS for span in _scored(kind, text)]
    for kind in FURTHER_KINDS:
        more = [span for span in _scored(kind, text) if span[3] >= least_score]
        if more:
            taken = bytearray(len(text))
            for start, end, *_ in found:
                taken[start:end] = b"x" * (end - start)
            found += [span for span in more if not any(taken[span[0]:span[1]])]
    return sorted(found, key=lambda span: span[0])


def masked(text: str, spans: list[tuple[int, int, str, float]]) -> str:
    """``text`` with the name of its kind in place of each span; overlapping ones become one."""
    parts, done = [], 0
    for start, end, kind, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE,
                       with_text: bool = False) -> DataFrame:
    """doc_id and spans (start, end, kind, score) of every whole text.

    Places are code points, ends exclusive.  Null and empty texts have no spans; repeated
    rows give equal results.  With ``with_text`` a column ``masked`` has the text without its
    personal data (null for null).  Other columns are not read.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()),
                      ("score", pa.float64())])
    schema = "doc_id long, spans array<struct<start:long,end:long,kind:string,score:double>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = part.column("text").to_pylist()
                spans = [personal_spans(text or "", least_score) for text in texts]
                columns = [part.column("doc_id"), pa.array(
                    [[dict(zip(("start", "end", "kind", "score"), s)) for s in found] for found in spans],
                    pa.list_(span))]
                if with_text:
                    columns.append(pa.array([None if text is None else masked(text, found)
                                             for text, found in zip(texts, spans)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "masked"][:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, schema + (", masked string" if with_text else ""))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts of the base kinds, their digest, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def of_kinds(*names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*names))

    names = [kind.name for kind in BASE_KINDS]
    counts = [F.size(of_kinds(name)).cast("long").alias(f"n_{name}") for name in names]
    return found.select("doc_id", *counts, F.sha2(span_list(of_kinds(*names)), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
