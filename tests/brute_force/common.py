"""Grouping and row-numbering helpers for Python lists."""

from collections import defaultdict


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def enumerate_within_groups(rows, group_key, sort_key):
    """Return ``(index, row)`` pairs with each row's zero-based index in its sorted group."""
    groups = group_rows(rows, group_key).values()
    return [
        (i, row)
        for group in groups
        for i, row in enumerate(sorted(group, key=sort_key))
    ]


def host_of(row):
    return row.host
