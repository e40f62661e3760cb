"""Brute-force reference implementations of the corpus operators."""

import hashlib
import heapq
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(sequence: list[str], size: int) -> list[tuple]:
    return list(zip(*(sequence[offset:] for offset in range(size))))


def shingle_set(text: str | None, size: int) -> set[tuple]:
    tokens = words(lower(text))
    return set(ngrams(tokens, min(size, len(tokens))))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def similar_groups(
    shingle_sets: list[tuple[int, set]], threshold: Fraction
) -> dict[int, int]:
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    )
    return components((doc_id for doc_id, _ in shingle_sets), edges)


def benchmark_windows(items: Iterable[tuple]) -> dict[tuple, set]:
    windows = defaultdict(set)
    for item_id, text in items:
        tokens = alphanumeric_words(text)
        for window in ngrams(tokens, min(13, len(tokens))):
            windows[window].add(item_id)
    return windows


def benchmark_hits(
    text: str | None, windows: dict[tuple, set]
) -> tuple[int, set[int], list[str]]:
    """Return the word count, matched word positions and matching benchmark item ids for a text."""
    tokens = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, windows)):
        for start, ngram in enumerate(ngrams(tokens, size)):
            if ngram in windows:
                hit_positions.update(range(start, start + size))
                item_ids |= windows[ngram]
    return len(tokens), hit_positions, sorted(map(str, item_ids - {None}))


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(trigrams := ngrams(tokens, 3))
    repeated_positions = {
        i + k for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for k in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    def detect_fault(index: int, role: str, text: str) -> str | None:
        if not words(text):
            return "blank"
        if (role, text) in turns[:index]:
            return "duplicate"
        return None if words(text)[-1][-1] in ".!?" else "truncated"

    return [detect_fault(index, *turn) for index, turn in enumerate(turns)]


def min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the cheapest repair, using uniform-cost search."""
    faults = turn_faults(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (index, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((index, role_initials))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [(2, "I", [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((3, "D", []))
            if faults[index] not in ("blank", "duplicate"):
                penalty, text = faults[index] == "truncated", turns[index][1]
                edits.append((penalty, "K", [turns[index]]))
                edits += [
                    (2 + penalty, "R", [(role, text)]) for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, new_turns in edits:
            next_state = index + (edit_code != "I"), (*repaired, *new_turns)
            heapq.heappush(queue, (cost + edit_cost, audit + edit_code, *next_state))


def ordered_turns(rows: list[tuple]) -> list[tuple[str, str]]:
    """Sort one conversation's (turn, role, text) rows and return the (role, text) pairs."""
    sort_keys = (
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    return [row[2:] for row in sorted(sort_keys)]


def repair_report(rows: list[tuple]) -> tuple:
    turns = ordered_turns(rows)
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = min_cost_repair(turns)
    role_transitions = (prev[0][:1] + curr[0][:1] for prev, curr in ngrams(turns, 2))
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
