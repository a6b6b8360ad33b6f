"""Sorted runs of byte strings that know their common prefixes, and their merge.

A run is front-coded: each string is stored as the length of the prefix it shares with the one before
and the rest. The merge is a tournament of losers over the runs (Ng and Kakehi, 2008; Bingmann et al.,
2017). Every waiting string remembers how much it shares with the last winner. A string that
shares more comes first, and only strings that share equally much are compared, from that place on,
so no known prefix is read twice. The merge also tells what each string shares with the one before.
"""

from __future__ import annotations

from collections.abc import Iterator


def shared(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings that are known to agree up to ``start``."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (differ.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix lengths and rests of sorted strings."""
    lengths = [shared(a, b) for a, b in zip(strings, strings[1:])]
    lengths = [0, *lengths] if strings else []
    return lengths, [s[n:] for s, n in zip(strings, lengths)]


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs: for each string its run, what it shares with the one before, and itself."""
    waiting: list[bytes | None] = [None] * len(runs)
    known = [0] * len(runs)

    def step(run: int) -> None:
        found = next(runs[run], None)
        if found is None:
            waiting[run] = None
        else:
            known[run] = found[0]
            waiting[run] = (waiting[run] or b"")[:found[0]] + found[1]

    def loses(i: int, j: int) -> bool:
        """Whether run ``i`` comes after run ``j``; the later one then knows what it shares with the other."""
        a, b = waiting[i], waiting[j]
        if a is None or b is None:
            return a is None
        if known[i] != known[j]:
            return known[i] < known[j]
        same = shared(a, b, known[i])
        later = a[same:same + 1] > b[same:same + 1]
        known[i if later else j] = same
        return later

    for run in range(len(runs)):
        step(run)
    losers = [0] * len(runs)

    def play(node: int) -> int:
        if node >= len(runs):
            return node - len(runs)
        i, j = play(2 * node), play(2 * node + 1)
        if loses(i, j):
            i, j = j, i
        losers[node] = j
        return i

    winner = play(1) if runs else -1
    while runs and waiting[winner] is not None:
        yield winner, known[winner], waiting[winner]
        step(winner)
        node = (winner + len(runs)) // 2
        while node:
            if loses(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2
