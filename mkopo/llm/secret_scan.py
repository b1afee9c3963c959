"""Secret scans: passwords, keys and tokens in whole texts.

The rules become one automaton, which reads every byte once and finds the secrets of all rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mkopo.llm.automaton import END, MatchFinder, compile_patterns
from mkopo.llm.texts import Texts, arrow_list, map_texts


@dataclass(frozen=True)
class SecretRule:
    """A secret, and what has to stand ahead of it. Both belong to the span."""

    kind: str
    secret: str
    ahead: str = ""
    #: Bytes that the secret has at least; shorter ones are dropped once found.
    least: int = 1
    fold_case: bool = False


ASSIGN = SecretRule("assign", "[A-Za-z0-9+/_.=-]+", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?", 8, True)
ACCESS = SecretRule("access", "AKIA[A-Z0-9]+", least=16)
HEX = SecretRule("hex", "[0-9a-f]{32,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?-----"),
    SecretRule("code_host_token", "[A-Za-z0-9]+", "gh[pousr]_", 36),
    SecretRule("chat_token", "[A-Za-z0-9-]+", "xox[abprs]-", 10),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, text: str = "text", rules: Sequence[SecretRule] = RULES, carry: list[str] | None = None) -> DataFrame:
    """Adds `secrets`: kind, start and end of each span in code points, end exclusive, by start and then in the order of the rules.

    Matches of a kind are leftmost and don't overlap. Null and empty texts have none.
    """
    rules = tuple(rules)
    finder = MatchFinder([(r.ahead + r.secret, r.fold_case) for r in rules])
    ahead = [compile_patterns([(r.ahead, r.fold_case)], one_match=True) if r.ahead else None for r in rules]
    held = docs.sparkSession.sparkContext.broadcast((finder, ahead))

    def compute():
        finder, ahead = held.value

        def work(texts: Texts, _) -> dict:
            data = bytes([END]).join([*(texts.bytes_of(i) for i in range(len(texts))), b""])
            found = [(start, r, end) for r, start, end in finder.find(data) if end - (ahead[r].longest(data, start) if ahead[r] else start) >= rules[r].least]
            start, rule, end = np.array(sorted(found), dtype=np.int64).reshape(-1, 3).T
            # in `data`, each text has one byte more
            owner = np.searchsorted(texts.offsets[1:] + np.arange(1, len(texts) + 1), start, side="right")
            first = texts.code_points[texts.offsets[owner]]
            kinds = pa.array([r.kind for r in rules]).take(pa.array(rule))
            places = [pa.array(texts.code_points[at - owner] - first) for at in (start, end)]
            spans = pa.StructArray.from_arrays([kinds, *places], fields=list(SPANS.value_type))
            return {"secrets": arrow_list(spans, np.bincount(owner, minlength=len(texts))).cast(SPANS)}

        return work

    return map_texts(docs, text, compute, "secrets array<struct<kind:string,start:bigint,end:bigint>>", docs.columns if carry is None else carry)
