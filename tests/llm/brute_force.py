"""What the operators must compute, written as plainly as possible for small inputs."""

import math
import re
from collections import defaultdict
from itertools import combinations


def spaced_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None) -> set[tuple]:
    words = spaced_words(text)
    return (
        {tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def components(nodes, links) -> dict[int, int]:
    """The least node that each node reaches."""
    groups = {node: {node} for node in nodes}
    for one, other in links:
        if groups[one] is not groups[other]:
            merged = groups[one] | groups[other]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_links(docs: dict[int, str | None]) -> list[tuple]:
    sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in docs.items()}

    def similar(one: set, other: set) -> bool:
        shared = len(one & other)
        return shared > 0 and 100 * shared >= 75 * (len(one) + len(other) - shared)

    return [(a, b) for a, b in combinations(sets, 2) if similar(sets[a], sets[b])]


def near_duplicate_groups(docs: dict[int, str | None]) -> dict[int, tuple]:
    roots = components(docs, near_duplicate_links(docs))
    return {
        key: (len(shingles(docs[key])), root, key == root)
        for key, root in roots.items()
    }


def without_repeats(docs: dict[int, str | None], window: int) -> dict[int, tuple]:
    """Each document's removed spans and kept bytes."""
    seen, result = set(), {}
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - window + 1):
            if data[at : at + window] in seen:
                removed[at : at + window] = b"\1" * window
            seen.add(data[at : at + window])
        spans = [run.span() for run in re.finditer(b"\1+", removed)]
        result[doc_id] = spans, bytes(
            byte for byte, gone in zip(data, removed) if not gone
        )
    return result


def contamination(
    docs: dict[int, str | None], items: list[tuple], window: int
) -> dict[int, tuple]:
    """Each document's words, hit words, item ids and verdict."""

    def words_of(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    windows = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for at in range(max(len(words) - window + 1, bool(words))):
            windows[words[at : at + window]].add(item_id)
    lengths, result = set(map(len, windows)), {}
    for doc_id, text in docs.items():
        words, hit, found = words_of(text), set(), set()
        for length in lengths:
            for at in range(len(words) - length + 1):
                if words[at : at + length] in windows:
                    hit.update(range(at, at + length))
                    found |= windows[words[at : at + length]]
        listed = sorted(str(item_id) for item_id in found - {None})
        result[doc_id] = (
            len(words),
            len(hit),
            listed,
            bool(hit) and 20 * len(hit) >= len(words),
        )
    return result


def without_boilerplate(docs: list[tuple], min_sites: int) -> list[tuple]:
    """(doc_id, text, lines removed) for each (doc_id, text, site)."""
    sites = defaultdict(set)
    for _, text, site in docs:
        for line in (text or "").split("\n"):
            if line.encode().strip() and site is not None:
                sites[line.encode().strip()].add(site)
    result = []
    for doc_id, text, _ in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(sites[line.encode().strip()]) < min_sites]
        result.append((doc_id, text and "\n".join(kept), len(lines) - len(kept)))
    return result


def mixture_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    targets, open_sources, left = {}, set(sizes), sum(sizes.values())
    while open_sources:
        unit = left / sum(weights[source] for source in open_sources)
        over = {
            one for one in open_sources if unit * weights[one] > max_epochs * sizes[one]
        }
        if not over:
            return targets | {source: unit * weights[source] for source in open_sources}
        targets |= {source: max_epochs * sizes[source] for source in over}
        left -= sum(max_epochs * sizes[source] for source in over)
        open_sources -= over
    return targets


def quantized(vector: list | None, scale: int = 256) -> list[int] | None:
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def top_inner_products(
    queries: dict[int, list], data: dict[int, list], k: int
) -> list[tuple]:
    result = []
    for query_id, query in queries.items():
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in data.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return sorted(result)
