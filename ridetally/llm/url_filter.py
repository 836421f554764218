"""Allow or block URLs using a trie of host labels and path segments."""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.broadcasts import broadcast
from ridetally.llm.texts import sanitize_text, with_batch_columns

ALLOW, BLOCK = "allow", "block"
# Every Python worker holds the trie in memory. This limit allows roughly 750,000 entries, or 250 MB.
MAX_RULE_CHARACTERS = 16_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple[int, int, bool]:
        return len(self.name), len(self.host), self.verdict == BLOCK


class RuleTrie:
    """A trie of rules, keyed by host labels from right to left and then by complete path segments.

    The text after a rule's last slash is its *stem*, which is prefix-matched against the URL's next segment.
    Nodes are integers and all edges are stored in one dictionary, which keeps the trie small and flat.
    """

    def __init__(
        self, rules: Iterable[Rule], max_characters: int = MAX_RULE_CHARACTERS
    ):
        self._edges: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], Rule] = {}
        self._longest_stem: dict[int, int] = {}
        total_characters = 0
        for rule in rules:
            total_characters += len(rule.name)
            if total_characters > max_characters:
                raise ValueError(
                    f"the rules are too long to broadcast: over {max_characters} characters"
                )
            self._add(rule._replace(host=rule.host.translate(_LOWER_CASE)))

    def longest_match(self, host: str, path: str) -> Rule | None:
        return max(
            self._matches(host, path), key=lambda rule: rule.precedence, default=None
        )

    def _add(self, rule: Rule) -> None:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or not rule.host
            or "/" in rule.host
            or rule.path[:1] not in ("", "/")
        ):
            raise ValueError(f"not a valid rule: {rule}")
        *segments, stem = rule.path.split("/")
        node = 0
        for edge_label in [
            *reversed(rule.host.split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = self._edges.setdefault((node, edge_label), len(self._edges) + 1)
        if rule.verdict == BLOCK or (node, stem) not in self._rules:
            self._rules[node, stem] = rule
        self._longest_stem[node] = max(len(stem), self._longest_stem.get(node, 0))

    def _matches(self, host: str, path: str) -> Iterator[Rule]:
        node, segments = 0, path.split("/")
        for label in reversed(host.split(".")):
            if (node := self._edges.get((node, label))) is None:
                return
            yield from self._path_matches(node, segments)

    def _path_matches(self, node: int, segments: list[str]) -> Iterator[Rule]:
        for segment in segments:
            for length in range(
                min(len(segment), self._longest_stem.get(node, -1)) + 1
            ):
                if rule := self._rules.get((node, segment[:length])):
                    yield rule
            if (node := self._edges.get((node, f"{segment}/"))) is None:
                return


def apply_url_rules(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's `host` and `path`, its best-matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and includes any
    port or username. The path follows, up to `?` or `#`. The longest matching rule wins; ties go to the
    longer host, then to the blocking rule. If no rule matches, `rule` is null and the verdict is
    `default`. The trie is size-checked and broadcast, so no shuffle is needed.

    A null or empty URL, or one without `://`, has an empty host and path. Each row is evaluated independently,
    with no truncation or deduplication. Existing columns with any of the four names are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    trie = broadcast(pages.sparkSession, RuleTrie(rules))

    def match_rules(addresses: pa.Array) -> list[pa.Array]:
        results = []
        for address in addresses.to_pylist():
            host, slash, rest = address.partition("/")
            rule = trie.value.longest_match(host, slash + rest)
            results.append(
                (
                    host,
                    slash + rest,
                    rule and rule.name,
                    rule.verdict if rule else default,
                )
            )
        return [pa.array(column, pa.string()) for column in zip(*results)]

    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    address = F.concat(F.translate(host, ascii_uppercase, ascii_lowercase), path)
    return with_batch_columns(
        pages,
        address,
        "host string, path string, rule string, verdict string",
        lambda: match_rules,
    )
