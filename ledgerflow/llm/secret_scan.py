"""Finds secrets in texts with one combined automaton over all rules."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.automaton import FOREVER, Automaton, Rule, compile_rule
from ledgerflow.session import ship_code

# A credential that is given to a name, an access key id, and a long hexadecimal string.
BASE_RULES = (
    compile_rule(
        "assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", least=6
    ),
    compile_rule("access", "AKIA[A-Z0-9]+", least=16),
    compile_rule("hex", "[0-9a-f]+", least=24),
)
# Tokens of code hosts and chat services, keys of payment services, and headers of private keys.
RULES = (
    *BASE_RULES,
    compile_rule("host", "gh[opusr]_[A-Za-z0-9]+", size=(40, 40)),
    compile_rule("chat", "xox[abprs]-[A-Za-z0-9-]+", size=(15, FOREVER)),
    compile_rule("payment", "[rs]k_live_[A-Za-z0-9]+", size=(32, 32)),
    compile_rule("private", "-----BEGIN (RSA |EC |DSA |OPENSSH |)PRIVATE KEY-+"),
)

SPANS = "array<struct<kind:string,start:long,end:long>>"


@lru_cache(maxsize=4)
def automaton(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """The automaton of ``rules``, built once per process."""
    return Automaton(rules)


def find_spans(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, exclusive) of every match in ``text``, by start, then rule."""
    data = text.encode()
    found = automaton(rules).scan(data)
    if len(data) == len(text):
        return [(rules[rule].name, start, end) for start, rule, end in found]
    # count characters once, from one edge to the next
    edges, characters, before = {}, 0, 0
    for edge in sorted({at for start, _, end in found for at in (start, end)}):
        characters += len(data[before:edge].decode())
        edges[edge], before = characters, edge
    return [(rules[rule].name, edges[start], edges[end]) for start, rule, end in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every secret in every whole text: doc_id and spans (array of kind, start, end).

    One row per row of ``docs``; a text without secrets, an empty and a null text have no
    spans. A null or repeated doc_id is passed on. Other columns are ignored.
    """
    ship_code(docs.sparkSession)
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in find_spans(text.as_py() or "", rules)]
                for text in batch["text"]
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(spans, spans_type)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets, such as ``[hex]``.

    Overlapping secrets of different kinds are replaced together, by the first one's kind.
    All rows and columns stay; a null text stays null.
    """
    ship_code(docs.sparkSession)

    def masked(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for kind, start, end in find_spans(text, rules):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked)

    return docs.withColumn("text", mask("text"))
