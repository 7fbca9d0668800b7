"""URL allowlists and blocklists, matched with a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.batches import sanitize_utf8
from headroom.llm.frames import unique_column_name

ALLOW, BLOCK = "allow", "block"
# Each trie is broadcast and uses tens of bytes per rule character.
MAX_TRIE_CHARACTERS = 4_000_000
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. An empty host matches any host."""

    verdict: str
    host: str
    path: str = ""


class _Match(NamedTuple):
    """A matching rule. If several rules match, the greatest in tuple order takes precedence."""

    length: int
    host_length: int
    verdict: str
    rule: str | None


_MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    *,
    default: str = ALLOW,
    url_column: str = "url",
    max_trie_characters: int = MAX_TRIE_CHARACTERS,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (host plus path, or null) and its ``verdict`` to every row.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, including any port or username,
    with A-Z lowercased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    An empty URL path does not match the prefix ``/``, so site-wide rules should use an empty path.

    The longest matching rule takes precedence. Ties go to the longer host, then to ``BLOCK``. If no rule matches, the
    verdict is ``default``. Rule sets larger than ``max_trie_characters`` are split into multiple tries, each broadcast
    separately. No shuffle is required.

    URLs may be of any length. Duplicate rows are preserved, and empty input gives empty output. Existing columns with
    any of the four output names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW} or {BLOCK}")
    sc = pages.sparkSession.sparkContext
    trie_broadcasts = [
        sc.broadcast(_build_trie(chunk))
        for chunk in _chunk_rules(rules, max_trie_characters)
    ]
    default_match = _Match(-1, -1, default, None)

    def find_best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        tries = [broadcast.value for broadcast in trie_broadcasts]
        best_matches = [
            max(
                (
                    match
                    for trie in tries
                    for match in _find_matching_rules(*trie, host, path)
                ),
                default=default_match,
            )
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(
            best_matches,
            pa.struct(
                zip(_Match._fields, [pa.int32(), pa.int32(), pa.string(), pa.string()])
            ),
        )

    host, path = (
        F.regexp_extract(sanitize_utf8(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    match_column = unique_column_name(pages, "match")
    matched = parsed.withColumn(
        match_column,
        F.arrow_udf(find_best_match, _MATCH_SCHEMA).asNondeterministic()(
            "host", "path"
        ),
    )
    return matched.withColumns(
        {"rule": F.col(match_column)["rule"], "verdict": F.col(match_column)["verdict"]}
    ).drop(match_column)


def _chunk_rules(rules: Iterable[Rule], max_characters: int) -> Iterator[list[Rule]]:
    chunk, num_characters = [], 0
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or "/" in host or path[:1] not in ("", "/"):
            raise ValueError(f"Malformed rule: {verdict} {host!r} {path!r}")
        if chunk and num_characters + len(host + path) > max_characters:
            yield chunk
            chunk, num_characters = [], 0
        chunk.append(Rule(verdict, host.translate(_LOWER_CASE), path))
        num_characters += len(host + path)
    yield chunk


def _build_trie(rules: list[Rule]) -> tuple[dict, dict]:
    """Build a trie with integer node ids and return its ``edges`` and ``suffixes``.

    Edges are host labels in reverse order, followed by complete path segments with their trailing slash. A suffix is
    the part of a rule's path after the last slash; suffixes are indexed by node and length.
    """
    edges: dict[tuple[int, str], int] = {}
    suffixes: dict[int, dict[int, dict[str, tuple]]] = {}
    for verdict, host, path in rules:
        *segments, suffix = path.split("/")
        node = 0
        for edge_label in [
            *reversed(host.split(".") if host else []),
            *(f"{segment}/" for segment in segments),
        ]:
            node = edges.setdefault((node, edge_label), len(edges) + 1)
        rules_by_suffix = suffixes.setdefault(node, {}).setdefault(len(suffix), {})
        rules_by_suffix[suffix] = max(
            rules_by_suffix.get(suffix, ()),
            (len(host + path), len(host), verdict, host + path),
        )
    return edges, suffixes


def _find_matching_rules(
    edges: dict, suffixes: dict, host: str, path: str
) -> Iterator[tuple]:
    labels = host.split(".")
    segments = path.split("/")
    host_node = 0
    while host_node is not None:
        node = host_node
        for segment in segments:
            for length, rules_by_suffix in suffixes.get(node, {}).items():
                if match := rules_by_suffix.get(segment[:length]):
                    yield match
            if (node := edges.get((node, f"{segment}/"))) is None:
                break
        host_node = edges.get((host_node, labels.pop())) if labels else None
