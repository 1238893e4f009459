"""Finding and masking credentials in documents.

All rules are compiled into one deterministic automaton that reads each text once and
tells which rules match in it. Only texts with a match are then searched for the exact
spans of those rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeflow.llm.automaton import LineScanner
from pledgeflow.llm.texts import unused_name, utf8_chunks
from pledgeflow.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` gives leftmost matches without overlap; those whose ``group`` is shorter than ``least`` are dropped.

    The automaton is built from ``screen`` where it is given: an expression that matches
    wherever a kept match lies, for patterns that match in nearly every text or that the
    automaton does not support.
    """

    kind: str
    pattern: str
    group: int
    least: int
    screen: str | None = None


_KEY_HEADER = r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
# What stands between two pieces of a key: line ends, also escaped ones, indents, quotes; never another marker.
_KEY_GAP = r"(?:(?!-----)(?:\\++[nrt]?+|[^A-Za-z0-9\\]))*+"
_KEY_FIELDS = rf"(?:{_KEY_GAP}(?:Proc-Type|DEK-Info):\x20*[^\s\\]++)*+"
_KEY_END = "-----END [A-Z ]*PRIVATE KEY-----"
_SHORT_PIECE = rf"(?:{_KEY_GAP}[A-Za-z0-9][A-Za-z0-9+/=]*+)?+"
_LONG_PIECE = rf"(?:{_KEY_GAP}[A-Za-z0-9][A-Za-z0-9+/=]{{15,}}+)"
# A key runs over its long pieces and the short one after them, to its end marker unless it was cut off.
_KEY_REST = rf"{_KEY_FIELDS}(?:{_LONG_PIECE}*+{_SHORT_PIECE}{_KEY_GAP}{_KEY_END}|{_LONG_PIECE}++{_SHORT_PIECE})"

RULES = (
    SecretRule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
    SecretRule("private_key", rf"(?s:{_KEY_HEADER}(?:{_KEY_REST})?)", 0, 1, _KEY_HEADER),
    SecretRule("repo_token", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
)
#: Kinds that every scan reports; the rest are extra.
BASE_KINDS = ("assign", "access", "hex")

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@cache
def _compiled(rules: tuple[SecretRule, ...]) -> tuple[LineScanner, list[re.Pattern]]:
    return LineScanner([rule.screen or rule.pattern for rule in rules]), [re.compile(rule.pattern) for rule in rules]


def _spans(text: str, flags: int, rules: tuple[SecretRule, ...]) -> list[dict]:
    found = [
        (match.start(), order, rule.kind, match.end())
        for order, (rule, pattern) in enumerate(zip(rules, _compiled(rules)[1], strict=True))
        if flags >> order & 1
        for match in pattern.finditer(text)
        if len(match[rule.group]) >= rule.least
    ]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def secret_spans(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """All secrets in a text as (kind, start, end) in code points, by start, then in the rules' order.

    The end is exclusive. A null or empty text has none.
    """
    rules = tuple(rules)

    @F.arrow_udf(_SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _compiled(rules)[0]
        for texts in batches:
            out: list[list[dict]] = []
            for content, offsets in utf8_chunks(texts):
                first = len(out)
                for i, flags in enumerate(scanner.scan(content, offsets).tolist()):
                    out.append(_spans(texts[first + i].as_py(), flags, rules) if flags else [])
            yield pa.array(out, _ARROW_SPANS)

    return find(text)


def mask_secrets(docs: DataFrame, text_column: str = "text", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``[kind]``; all rows and columns stay, texts without secrets unchanged.

    Overlapping secrets are replaced together, under the kind of the first.
    """
    spans = unused_name(docs, "secret_spans")
    text = F.col(text_column)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["end"]
        gap = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        return F.struct(
            F.when(apart, F.concat(done["text"], gap, F.lit("["), span["kind"], F.lit("]"))).otherwise(done["text"]).alias("text"),
            F.greatest(done["end"], span["end"]).alias("end"),
        )

    masked = F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))
    found = docs.withColumn(spans, secret_spans(text, rules))
    return found.withColumn(text_column, F.when(F.size(spans) > 0, masked).otherwise(text)).select(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the number of secrets of each base kind and all spans as ``kind:start:end``."""

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))

    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
