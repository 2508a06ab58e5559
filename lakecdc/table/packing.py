"""Which data files of a route to merge, judged by their sizes."""

from __future__ import annotations

from typing import NamedTuple


class DirectoryFiles(NamedTuple):
    """The data files in one directory: their number, total size and smallest size in bytes."""

    directory: str
    files: int
    size: int
    smallest: int


class Merge(NamedTuple):
    """Directories to rewrite together into ``files`` files."""

    directories: list[str]
    files: int


def plan_merges(route: list[DirectoryFiles], target_bytes: int) -> list[Merge]:
    """The merges that one route needs; none if its files are fine.

    A route of at most ``target_bytes`` becomes one file. In a larger one, directories with a file under a quarter of the
    target join their neighbours in the given order until they reach the target; the others stay as they are. A merge always
    leaves fewer files than it takes, so planning again after each pass comes to an end.
    """
    least = target_bytes // 4
    size = lambda group: sum(d.size for d in group)
    if size(route) <= target_bytes:
        groups = [route]
    else:
        groups, open_group = [], []
        for found in route:
            if found.smallest >= least and (not open_group or size(open_group) >= least):
                groups += [open_group, [found]]
                open_group = []
                continue
            open_group.append(found)
            if size(open_group) >= target_bytes:
                groups.append(open_group)
                open_group = []
        groups = [g for g in groups if g]
        if open_group and groups and size(open_group) < least:
            groups[-1] += open_group
        elif open_group:
            groups.append(open_group)
    merges = []
    for group in groups:
        count = sum(d.files for d in group)
        healthy = len(group) == 1 and group[0].smallest >= least and size(route) > target_bytes
        if count > 1 and not healthy:
            merges.append(Merge([d.directory for d in group], max(1, min(count - 1, round(size(group) / target_bytes)))))
    return merges
