"""URL allowlists and blocklists, stored as a trie over reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, translate

from cardvigil.llm.documents import sanitize_text, with_struct_fields
from cardvigil.llm.workers import apply_model

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000
URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, with ``path`` matched as a prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple:
        return len(self.name), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _TrieNode:
    """``rules`` holds the rules ending at this node, keyed by path suffix after the last slash."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    rules: dict[str, Rule] = field(default_factory=dict)
    longest_rest: int = 0


class RuleTrie:
    """Indexes rules by reversed host labels, then by path segments with their trailing slashes."""

    def __init__(self, rules: Iterable[Rule], default: str = ALLOW) -> None:
        self._root = _TrieNode()
        self._default = _validate_verdict(default)
        for verdict, host, path in rules:
            self._add(
                Rule(_validate_verdict(verdict), host.encode().lower().decode(), path)
            )

    def _add(self, rule: Rule) -> None:
        *segments, suffix = rule.path.split("/")
        node = self._root
        for key in [
            *reversed(rule.host.split(".")),
            *[f"{segment}/" for segment in segments],
        ]:
            node = node.children.setdefault(key, _TrieNode())
        node.rules[suffix] = max(
            rule, node.rules.get(suffix, rule), key=Rule.precedence
        )
        node.longest_rest = max(node.longest_rest, len(suffix))

    def _fitting(self, host: str, path: str) -> Iterator[Rule]:
        host_node, segments = self._root, path.split("/")
        for label in reversed(host.split(".")):
            if not (host_node := host_node.children.get(label)):
                return
            node = host_node
            for segment in segments:
                for length in range(min(len(segment), node.longest_rest) + 1):
                    if rule := node.rules.get(segment[:length]):
                        yield rule
                if not (node := node.children.get(f"{segment}/")):
                    break

    def longest_match(self, host: str, path: str) -> Rule | None:
        return max(self._fitting(host, path), key=Rule.precedence, default=None)

    def judge(self, paths: pa.Array, hosts: pa.Array) -> pa.Array:
        matches = list(map(self.longest_match, hosts.to_pylist(), paths.to_pylist()))
        names = pa.array([rule and rule.name for rule in matches], pa.string())
        verdicts = pa.array(
            [rule.verdict if rule else self._default for rule in matches]
        )
        return pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])


def _validate_verdict(verdict: str) -> str:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}.")
    return verdict


def parse_url_parts(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://`` and the unmodified ``path``."""
    host, path = (
        regexp_extract(sanitize_text(url), URL_PARTS_PATTERN, group) for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def classify_urls(
    df: DataFrame,
    rules: Iterable[Rule],
    url_column: str = "url",
    default: str = ALLOW,
    max_rules: int = MAX_RULES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the longest matching ``rule`` and its ``verdict``.

    Ties are broken by the longer host, then by block over allow. If no rule matches, ``rule`` is
    null and the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and
    path. A port or user name counts as part of the host.

    The trie is broadcast, so exceeding ``max_rules`` raises ``ValueError``. No shuffle is needed.
    """
    rules = list(islice(rules, max_rules + 1))
    if len(rules) > max_rules:
        raise ValueError(
            f"More than {max_rules} rules; raise max_rules if workers can hold them."
        )
    trie = RuleTrie(rules, default)
    classification = apply_model(
        df.sparkSession,
        trie.judge,
        "rule string, verdict string",
        col("path"),
        col("host"),
    )
    return with_struct_fields(
        df.withColumns(parse_url_parts(url_column)), classification
    )
