"""Brute-force reference implementations for testing the graph and text operators."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import count, groupby, permutations

Edge = tuple[object, object]


def random_edges(
    seed: int, n_rows: int = 600, n_users: int = 60, n_items: int = 40
) -> list[Edge]:
    """Generate (user, item) edges that are skewed toward low IDs and include duplicates."""
    rng = random.Random(seed)
    return [
        (int(n_users * rng.random() ** 2), int(n_items * rng.random() ** 3))
        for _ in range(n_rows)
    ]


def pruning_passes(edges: list[Edge], min_degree: int) -> list[list[Edge]]:
    """Return the initial edges and those left after each k-core pruning pass that removes any."""
    passes = [edges]
    while True:
        for side in (1, 0):
            degrees = Counter(edge[side] for edge in edges)
            edges = [edge for edge in edges if degrees[edge[side]] >= min_degree]
        if len(edges) == len(passes[-1]):
            return passes
        passes.append(edges)


def core_numbers(edges: list[Edge]) -> tuple[dict, dict]:
    user_cores, item_cores = {}, {}
    for min_degree in count(1):
        edges = pruning_passes(edges, min_degree)[-1]
        if not edges:
            break
        user_cores |= dict.fromkeys((user for user, _ in edges), min_degree)
        item_cores |= dict.fromkeys((item for _, item in edges), min_degree)
    return user_cores, item_cores


def connected_components(edges: list[Edge]) -> list[set]:
    """Return each connected component as a set of ``("user", id)`` and ``("item", id)`` nodes."""
    neighbours = defaultdict(set)
    for user, item in edges:
        neighbours["user", user].add(("item", item))
        neighbours["item", item].add(("user", user))
    components = []
    while neighbours:
        frontier, visited = {next(iter(neighbours))}, set()
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - visited
            )
        components.append(visited)
    return components


def item_overlaps(edges: list[Edge]) -> list[tuple]:
    """Return (item, other, common users, Jaccard similarity) for each ordered overlapping pair."""
    users_by_item = defaultdict(set)
    for user, item in edges:
        users_by_item[item].add(user)
    return [
        (
            item,
            other,
            len(users & other_users),
            len(users & other_users) / len(users | other_users),
        )
        for (item, users), (other, other_users) in permutations(
            users_by_item.items(), 2
        )
        if users & other_users
    ]


def nearest_neighbours(edges: list[Edge], k: int) -> list[tuple]:
    sorted_pairs = sorted(
        item_overlaps(edges), key=lambda pair: (pair[0], -pair[3], pair[1])
    )
    return [
        (*pair, rank)
        for _, pairs in groupby(sorted_pairs, key=lambda pair: pair[0])
        for rank, pair in enumerate(pairs, start=1)
        if rank <= k
    ]


def csv_fields(line: str) -> tuple[str | None, ...]:
    """Parse a CSV line one character at a time."""
    fields, in_quotes, rest = [""], False, line
    while rest:
        char, rest = rest[0], rest[1:]
        if char == '"' and in_quotes and rest.startswith('"'):
            fields[-1], rest = fields[-1] + char, rest[1:]
        elif char == '"':
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
    return tuple(field or None for field in fields)


def tfidf_cosine_similarities(
    texts: dict[str, str | None],
) -> dict[tuple[str, str], float]:
    """Return the TF-IDF cosine similarity of every ordered pair of texts that contain words."""
    cleaned_texts = {
        key: "".join(
            char if char.isalpha() or char.isdecimal() else " " for char in text or ""
        )
        for key, text in texts.items()
    }
    term_counts = {
        key: Counter(text.lower().split())
        for key, text in cleaned_texts.items()
        if text.strip()
    }
    doc_freq = Counter(word for words in term_counts.values() for word in words)
    vectors = {}
    for key, words in term_counts.items():
        weights = {
            word: n * math.log(len(term_counts) / doc_freq[word])
            for word, n in words.items()
        }
        norm = math.hypot(*weights.values()) or 1
        vectors[key] = {word: weight / norm for word, weight in weights.items()}
    return {
        (key, other): sum(
            left[word] * right[word] for word in left.keys() & right.keys()
        )
        for (key, left), (other, right) in permutations(vectors.items(), 2)
    }
