"""Suffix array construction by Lyndon grouping, for the bounded text shard held by one task.

Implements Baier, "Linear-time Suffix Sorting" (2016). A suffix's Lyndon prefix extends to the next
smaller suffix. Suffixes are first sorted into groups with the same Lyndon prefix, then a single
pass orders each group. The algorithm is non-recursive and builds no reduced text.
"""

import numpy as np


def suffix_array(symbols: list[int]) -> list[int]:
    """Return suffix start offsets in lexicographic order. Symbols must be non-negative integers."""
    group, previous_smaller = _lyndon_groups([*symbols, -1])
    return _order_within_groups(group, previous_smaller)[1:]


def _lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """Return each suffix's group (as its start index in the array) and previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are finalised in descending order.
    A finalised group's prefix is appended to the prefixes of its members' previous smaller
    suffixes, which move to new groups at the end of their old ones. Those that gain more copies of
    the prefix rank higher.
    """
    _, rank, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    group_starts = np.cumsum(counts) - counts
    group = group_starts[rank].tolist()
    group_end = dict(zip(group_starts.tolist(), (group_starts + counts).tolist()))
    # Reassigned suffixes leave stale entries in their old group, which are skipped below.
    members: dict[int, list[int]] = {group_start: [] for group_start in group_end}
    for suffix, group_start in enumerate(group):
        members[group_start].append(suffix)

    previous_smaller = [-1] * len(symbols)
    for current_group in range(len(symbols) - 1, 0, -1):
        if current_group not in members:
            continue
        child_counts: dict[int, int] = {}
        for suffix in members.pop(current_group):
            if group[suffix] == current_group:
                parent = suffix - 1
                while parent >= 0 and group[parent] >= current_group:
                    parent = previous_smaller[parent]
                previous_smaller[suffix] = parent
                if parent >= 0:
                    child_counts[parent] = child_counts.get(parent, 0) + 1

        subgroups: dict[tuple[int, int], list[int]] = {}
        for parent, child_count in child_counts.items():
            subgroups.setdefault((child_count, group[parent]), []).append(parent)
        for (_, old_group), parents in sorted(subgroups.items(), reverse=True):
            end = group_end[old_group]
            new_group = group_end[old_group] = end - len(parents)
            group_end[new_group], members[new_group] = end, parents
            for parent in parents:
                group[parent] = new_group
    return group, previous_smaller


def _order_within_groups(group: list[int], previous_smaller: list[int]) -> list[int]:
    """Sort each group's members by the smaller suffix that follows their Lyndon prefix.

    In a left-to-right scan of the array, each suffix induces the position of every suffix whose
    Lyndon prefix ends just before it. These are found by following the chain of previous smaller
    suffixes from the preceding text position.
    """
    order = [len(group) - 1] * len(group)
    next_slot = list(range(len(group)))
    is_placed = bytearray(len(group))
    for suffix in order:
        candidate = suffix - 1
        while candidate >= 0 and not is_placed[candidate]:
            group_start = group[candidate]
            order[next_slot[group_start]] = candidate
            next_slot[group_start] += 1
            is_placed[candidate] = True
            candidate = previous_smaller[candidate]
    return order


def common_prefix_lengths(symbols: list[int], order: list[int]) -> list[int]:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor."""
    predecessors = [-1] * len(order)
    for previous, current in zip(order, order[1:]):
        predecessors[current] = previous
    text = [*symbols, -1]
    lcp_by_suffix = []
    length = 0
    # The LCP decreases by at most one from one text position to the next.
    for suffix, predecessor in enumerate(predecessors):
        length = length - 1 if length and predecessor >= 0 else 0
        while text[suffix + length] == text[predecessor + length]:
            length += 1
        lcp_by_suffix.append(length)
    return [lcp_by_suffix[suffix] for suffix in order]
