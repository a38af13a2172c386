"""Resolve the directories that hold a partitioned table's data files.

Files are stored in ``<generation>/<partition>/``. Each overwrite adds a generation containing only
the partitions it replaced. A partition resolves to the latest generation with a directory for it,
and an empty directory marks it as dropped. An unpartitioned table has one partition, named "".
"""

from __future__ import annotations

from dataclasses import dataclass, field

from millrace.tables.locations import Location


@dataclass(frozen=True)
class Layout:
    """A table's generations under ``root``, each with ``levels`` levels of partition directories."""

    root: Location
    levels: int
    # Safe to cache: new partitions go in the oldest generation, so later generations' partition lists never change.
    _restated: dict[str, list[str]] = field(default_factory=dict)

    def generations(self, after: int = -1) -> list[Location]:
        return [self.root / number for number in self.root.numbers() if number > after]

    def next_generation(self) -> Location:
        return self.root / (max(self.root.numbers(), default=-1) + 1)

    def is_untouched(self) -> bool:
        first, *later = self.generations()
        return not later and not first.has_entries()

    def partitions_in(self, directory: Location) -> list[str]:
        return directory.find("/".join(["*=*"] * self.levels)) if self.levels else [""]

    def files_in(self, directory: Location) -> dict[str, list[str]]:
        """Return the data file names under a directory, grouped by partition."""
        files: dict[str, list[str]] = {}
        for path in directory.find("*=*/" * self.levels + "part-*"):
            partition, _, name = path.rpartition("/")
            files.setdefault(partition, []).append(name)
        return files

    def homes(self, partitions: list[str] | None = None) -> dict[str, Location]:
        """Return the current locations of the given partitions (default: all) without listing data files."""
        oldest, *later = self.generations()
        paths = {
            name: oldest / name
            for name in (
                self.partitions_in(oldest) if partitions is None else partitions
            )
        }
        for generation in later:
            if str(generation) not in self._restated:
                self._restated[str(generation)] = self.partitions_in(generation)
            names = self._restated[str(generation)]
            paths |= {
                name: generation / name
                for name in names
                if partitions is None or name in paths
            }
        return paths

    def replaced(self) -> list[Location]:
        """Return the partition directories superseded by a newer generation."""
        seen: set[str] = set()
        superseded = []
        for generation in reversed(self.generations()):
            names = self.partitions_in(generation)
            superseded += [generation / name for name in names if name in seen]
            seen.update(names)
        return superseded
