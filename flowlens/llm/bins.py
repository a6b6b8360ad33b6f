"""Bin completion: pack items of whole-number lengths into as few bins as possible.

Items of one length are interchangeable, so the search works on how many items of each length
are left. It always fills the bin of the largest remaining item: it enumerates the undominated
ways to fill the rest of that bin, tries the one with the least waste first, and gives up on a
branch once its waste shows that it cannot beat the best packing found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

#: A bin's content, and how many bins are filled that way.
Filling = tuple[tuple[int, ...], int]

#: Fillings tried for one bin, and the work of a whole search, about a microsecond each. A search
#: that ends here keeps its best packing; no item is ever left out.
FILLINGS, WORK = 30, 1_000_000


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best-fit decreasing, one filling at a time: add the largest item that still fits."""
    left, packing = dict(counts), []
    while left:
        room, content = capacity, []
        for length in sorted(left, reverse=True):
            times = min(left[length], room // length)
            content += [length] * times
            room -= length * times
        packing.append(_use(left, tuple(content)))
    return packing


def _use(left: dict[int, int], content: tuple[int, ...], most: int | None = None) -> Filling:
    """Fill as many bins this way as the items allow, and take their items away."""
    times = min(left[x] // content.count(x) for x in set(content))
    times = min(times, most or times)
    for length in content:
        left[length] -= times
        if not left[length]:
            del left[length]
    return content, times


def bins_needed(counts: dict[int, int], capacity: int) -> int:
    """No packing has fewer bins (Martello and Toth's second bound).

    Items over ``capacity - small`` share a bin with none of at least ``small``, those over half
    the capacity not with each other, and the rest needs at least its volume.
    """
    best = -(-sum(x * n for x, n in counts.items()) // capacity)
    for small in {x for x in counts if x <= capacity // 2}:
        alone = sum(n for x, n in counts.items() if x > capacity - small)
        large = {x: n for x, n in counts.items() if capacity // 2 < x <= capacity - small}
        rest = sum(x * n for x, n in counts.items() if small <= x <= capacity // 2)
        room = sum((capacity - x) * n for x, n in large.items())
        best = max(best, alone + sum(large.values()) + max(0, -(-(rest - room) // capacity)))
    return max(best, sum(n for x, n in counts.items() if x > capacity // 2))


def _completions(left: dict[int, int], room: int, waste: int, work: list[int]) -> Iterator[tuple[int, ...]]:
    """Ways to fill ``room`` that leave at most ``waste`` of it, large items first."""
    lengths = sorted((x for x in left if x <= room), reverse=True)
    below = [0] * (len(lengths) + 1)  # volume of this and all smaller lengths
    for i in range(len(lengths) - 1, -1, -1):
        below[i] = below[i + 1] + lengths[i] * left[lengths[i]]
    stack = [(0, room, ())]
    most = work[0] // 20  # no single bin may use up the search
    while stack and most > 0:
        most -= 1
        work[0] -= 1
        i, free, content = stack.pop()
        while i < len(lengths) and lengths[i] > free:
            i += 1
        if i == len(lengths):
            if free <= waste:
                yield content
            continue
        if free - below[i] > waste:
            continue
        for times in range(min(left[lengths[i]], free // lengths[i]) + 1):
            stack.append((i + 1, free - times * lengths[i], content + (lengths[i],) * times))


def _dominated(content: tuple[int, ...], left: dict[int, int], available: int, free: int) -> bool:
    """Whether one remaining item could take the place of some of these and fill no less."""
    single, several = 0, 0  # bit t: one item, or several, have the sum t
    for length in content:
        several |= (single | several) << length
        single |= 1 << length
    def up_to_free_more(sums: int) -> int:
        reach, done = sums, 0
        while done < free:
            step = min(done + 1, free - done)
            reach |= reach << step
            done += step
        return reach
    others = available  # bit x: an item of length x stays outside
    for length in set(content):
        if left[length] == content.count(length):
            others ^= 1 << length
    reach = up_to_free_more(several)
    if free:
        free -= 1
        reach |= up_to_free_more(single << 1)
    return bool(reach & others)


def undominated(left: dict[int, int], room: int, waste: int, work: list[int]) -> list[tuple[int, ...]]:
    """Fillings of ``room`` worth trying, those with the least waste first."""
    if left.get(room):
        return [(room,)]  # a single item that fits exactly is never worse than another filling
    found, available = [], sum(1 << x for x in left)
    for content in _completions(left, room, waste, work):
        free = room - sum(content)
        work[0] -= 10
        if not _dominated(content, left, available, free):
            found.append((free, len(content), content))
            if len(found) == FILLINGS or not free and len(found) >= 8:
                break
    return [content for _, _, content in sorted(found)]


def pack(counts: dict[int, int], capacity: int, work: int = WORK) -> list[Filling]:
    """Pack ``counts[length]`` items of each length; lengths are from 1 to ``capacity``.

    Optimal when the search ends within ``work``, or when it meets the lower bound.
    """
    counts = {x: n for x, n in counts.items() if n}
    best = best_fit(counts, capacity)
    size = sum(n for _, n in best)
    bound, volume = bins_needed(counts, capacity), sum(x * n for x, n in counts.items())

    # Depth first. Each entry: items left, bins filled, their volume, and the fillings so far
    # as a linked list.
    stack, budget = [(counts, 0, 0, None)], [work]
    while stack and size > bound and budget[0] > 0:
        left, bins, filled, path = stack.pop()
        if not left:
            if bins < size:
                size, best = bins, []
                while path:
                    filling, path = path
                    best.append(filling)
            continue
        # To need a bin less than the best packing, all bins together may waste so much.
        waste = (size - 1) * capacity - volume - (bins * capacity - filled)
        if waste < 0 or bins + bins_needed_quickly(left, capacity) >= size:
            continue
        budget[0] -= len(left)
        largest = max(left)
        rest = dict(left)
        rest[largest] -= 1
        children = []
        for content in undominated({x: n for x, n in rest.items() if n}, capacity - largest, waste, budget):
            content = (largest, *content)
            most = min(left[x] // content.count(x) for x in set(content))
            free = capacity - sum(content)
            most = min(most, waste // free) if free else most
            for times in dict.fromkeys((most, most // 2, 1)):
                if times:
                    budget[0] -= len(left) // 10
                    after = dict(left)
                    filling = _use(after, content, times)
                    children.append((after, bins + times, filled + times * sum(content), (filling, path)))
        stack += reversed(children)
    return best


def bins_needed_quickly(left: dict[int, int], capacity: int) -> int:
    return max(-(-sum(x * n for x, n in left.items()) // capacity),
               sum(n for x, n in left.items() if x > capacity // 2))
