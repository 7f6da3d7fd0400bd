"""K-way merge of sorted runs using a loser tree (Knuth, volume 3, section 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")

# Sentinel for an exhausted run. It sorts after all regular entries, which are (False, item, run).
_EXHAUSTED = (True,)


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs, breaking ties by run index and buffering only one item per run.

    The runs are the leaves of a tournament tree whose internal nodes store the loser of each
    comparison. The winning run's next item needs only one comparison per level up to the root.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(iterators)
    if not n_runs:
        return

    def read_next_entry(run_index: int) -> tuple:
        return next(
            ((False, item, run_index) for item in iterators[run_index]), _EXHAUSTED
        )

    winners = [_EXHAUSTED] * n_runs + [
        read_next_entry(run_index) for run_index in range(n_runs)
    ]
    losers = [_EXHAUSTED] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while winner is not _EXHAUSTED:
        _, item, run_index = winner
        yield item
        winner = read_next_entry(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
