"""Find the passages of a text most similar to a template, using the Dice coefficient of bigrams.

A passage spans the words from ``start`` to ``end`` (exclusive). Bigram ``i`` begins at word ``i``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.columns import let, array_sum

_CELL_TYPE = "struct<similarity: double, first: int, last: int, bound: double>"


def dice_similarity(
    n_common: Column, n_extra: Column | int, template_bigrams: Column
) -> Column:
    """Return the Dice coefficient of a set with ``n_common`` template bigrams and ``n_extra`` others."""
    return 2 * n_common / (n_common + n_extra + F.size(template_bigrams))


def can_reach_threshold(
    bigrams: Column, template_bigrams: Column, threshold: float
) -> Column:
    """Return whether any subset of ``bigrams`` could reach the threshold, checking sizes first."""
    n_common = F.size(F.array_intersect(bigrams, template_bigrams))
    is_large_enough = dice_similarity(F.size(bigrams), 0, template_bigrams) >= threshold
    return is_large_enough & let(
        n_common, lambda count: dice_similarity(count, 0, template_bigrams) >= threshold
    )


def find_similar_passages(
    bigrams: Column,
    starts: Column,
    is_valid_end: Callable[[Column], Column],
    template: Column,
    threshold: float,
) -> Column:
    """Return ``start``, ``end``, ``similarity`` and ``is_rotated`` for passages matching a template.

    Considers every passage that begins at one of the sorted ``starts``, up to the size bound for
    the template's ``length``. Starts are bucketed by a third of the shortest possible match.
    Passages in the same bucket mostly overlap, so only the best one per bucket is returned.
    """
    template_bigrams = template["bigrams"]
    ratio = threshold / (2 - threshold)
    stride = F.ceil(F.size(template_bigrams) * (ratio / 3)).cast("int")
    max_length = F.ceil(template["length"] / ratio)

    def get_bucket(index: Column) -> Column:
        return F.floor(F.get(starts, index) / stride)

    def get_bucket_starts(index: Column) -> Column:
        following = F.sequence(index, F.least(index + stride, F.size(starts)) - 1)
        same_bucket = F.filter(following, lambda i: get_bucket(i) == get_bucket(index))
        return F.transform(same_bucket, lambda i: starts[i])

    def find_best_in_bucket(bucket_starts: Column) -> Column:
        offset = bucket_starts[0]
        limit = F.least(
            F.element_at(bucket_starts, -1) + max_length, F.size(bigrams)
        ).cast("int")
        window = F.transform(F.sequence(offset, limit - 1), lambda pos: bigrams[pos])
        ends = F.filter(
            F.sequence(limit + 1, offset + 2), lambda pos: is_valid_end(pos)
        )

        def search(window: Column) -> Column:
            def slice_bigrams(start: Column, end: Column) -> Column:
                return F.slice(
                    window, start - offset + 1, F.greatest(end - start - 1, F.lit(0))
                )

            best = let(
                ends,
                lambda ends: _find_best_passage(
                    slice_bigrams, bucket_starts, ends, template_bigrams, threshold
                ),
            )
            return F.when(
                can_reach_threshold(window, template_bigrams, threshold), best
            )

        return let(window, search)

    indexes = F.transform(starts, lambda _, index: index)
    bucket_offsets = F.filter(
        indexes, lambda i: ~get_bucket(i).eqNullSafe(get_bucket(i - 1))
    )
    passages = F.transform(
        F.transform(bucket_offsets, get_bucket_starts), find_best_in_bucket
    )
    return F.filter(passages, lambda passage: passage.isNotNull())


def drop_overlapping_matches(matches: Column) -> Column:
    """Greedily select matches in sort order, skipping any that are already at least half covered.

    A match with ``is_window`` set is also dropped if a longer selected match fully contains it.
    """

    def add_if_uncovered(acc: Column, match: Column) -> Column:
        overlap = array_sum(
            F.transform(acc, lambda other: _overlap_length(match, other))
        )
        return F.when(
            2 * overlap < _match_length(match), F.concat(acc, F.array(match))
        ).otherwise(acc)

    def drop_contained_windows(selected: Column) -> Column:
        def is_contained(match: Column) -> Column:
            longer = F.filter(
                selected, lambda other: _match_length(other) > _match_length(match)
            )
            return F.exists(
                longer,
                lambda other: _overlap_length(match, other) == _match_length(match),
            )

        return F.filter(
            selected, lambda match: ~(match["is_window"] & is_contained(match))
        )

    def select_matches(group: Column) -> Column:
        return F.aggregate(
            F.sort_array(group),
            F.slice(group, 1, 0),
            add_if_uncovered,
            drop_contained_windows,
        )

    return F.flatten(F.transform(_group_overlapping_matches(matches), select_matches))


def _find_best_passage(
    slice_bigrams: Callable[[Column, Column], Column],
    starts: Column,
    ends: Column,
    template_bigrams: Column,
    threshold: float,
) -> Column:
    """Find the best passage by branch and bound, or return null if none reaches the threshold.

    ``starts`` is ascending and ``ends`` is descending, and a cell covers a range of each. No passage
    in a cell has more template bigrams than its longest, or fewer extra bigrams than its shortest.
    Cells are split into quadrants only if this upper bound could beat the best passage so far.
    """

    def refine_cells(cells: Column, width: Column) -> Column:
        def split_cell(cell: Column) -> Column:
            offsets = [(0, 0), (0, width), (width, 0), (width, width)]
            corners = F.array(
                *(F.array(cell["first"] + a, cell["last"] + b) for a, b in offsets)
            )
            return F.filter(
                corners, lambda pos: (pos[0] < F.size(starts)) & (pos[1] < F.size(ends))
            )

        def get_innermost(positions: Column, index: Column) -> Column:
            return positions[F.least(index + width, F.size(positions)) - 1]

        def score_cell(corner: Column) -> Column:
            start_index, end_index = corner[0], corner[1]
            longest = slice_bigrams(starts[start_index], ends[end_index])
            shortest = slice_bigrams(
                get_innermost(starts, start_index), get_innermost(ends, end_index)
            )

            def build_cell(n_common: Column) -> Column:
                similarity, bound = (
                    dice_similarity(
                        n_common,
                        F.size(F.array_except(bigrams, template_bigrams)),
                        template_bigrams,
                    )
                    for bigrams in (longest, shortest)
                )
                return F.struct(similarity, start_index, end_index, bound).cast(
                    _CELL_TYPE
                )

            return let(F.size(F.array_intersect(longest, template_bigrams)), build_cell)

        def prune_cells(ranked: Column) -> Column:
            def is_candidate(cell: Column, rank: Column) -> Column:
                can_be_best = (rank == 0) | (cell["bound"] > ranked[0]["similarity"])
                return can_be_best & (cell["bound"] >= threshold)

            return F.filter(ranked, is_candidate)

        subcells = F.transform(F.flatten(F.transform(cells, split_cell)), score_cell)
        return let(F.sort_array(subcells, asc=False), prune_cells)

    def build_passage(cell: Column) -> Column:
        start = starts[cell["first"]]
        end = ends[cell["last"]]
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            cell["similarity"].alias("similarity"),
            _is_rotated(slice_bigrams(start, end), template_bigrams).alias(
                "is_rotated"
            ),
        )

    levels = F.length(F.bin(F.greatest(F.size(starts), F.size(ends)) - 1))
    widths = F.transform(
        F.sequence(levels - 1, F.lit(0)), lambda n: F.pow(2, n).cast("int")
    )
    initial_cells = F.array(F.struct(*map(F.lit, (0.0, 0, 0, 1.0))).cast(_CELL_TYPE))
    return F.get(
        F.transform(F.aggregate(widths, initial_cells, refine_cells), build_passage), 0
    )


def _is_rotated(bigrams: Column, template_bigrams: Column) -> Column:
    """Return whether the template's second half comes first, as in a span across two licences."""

    def are_halves_swapped(shared: Column) -> Column:
        half = F.shiftright(F.size(shared), 1)
        expected = F.slice(F.array_intersect(template_bigrams, shared), 1, half)
        return 2 * F.size(F.array_intersect(F.slice(shared, 1, half), expected)) < half

    return let(F.array_intersect(bigrams, template_bigrams), are_halves_swapped)


def _group_overlapping_matches(matches: Column) -> Column:
    """Group overlapping matches, starting a new group wherever all earlier matches have ended."""

    def split_at_gaps(sorted_matches: Column, ends: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return F.coalesce(
                F.get(ends, i - 1) <= F.get(sorted_matches, i)["start"], F.lit(True)
            )

        def build_groups(boundaries: Column) -> Column:
            def build_group(stop: Column, index: Column) -> Column:
                member_indexes = F.sequence(boundaries[index], stop - 1)
                return F.transform(member_indexes, lambda i: sorted_matches[i]["match"])

            return F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_group)

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_matches)), is_boundary),
            build_groups,
        )

    def group_sorted_matches(sorted_matches: Column) -> Column:
        return let(
            F.sort_array(sorted_matches["match"]["end"]),
            lambda ends: split_at_gaps(sorted_matches, ends),
        )

    def key_by_start(match: Column) -> Column:
        return F.struct(match["start"].alias("start"), match.alias("match"))

    return let(F.sort_array(F.transform(matches, key_by_start)), group_sorted_matches)


def _match_length(match: Column) -> Column:
    return match["end"] - match["start"]


def _overlap_length(left: Column, right: Column) -> Column:
    overlap = F.least(left["end"], right["end"]) - F.greatest(
        left["start"], right["start"]
    )
    return F.greatest(overlap, F.lit(0))
