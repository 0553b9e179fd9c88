"""Approximate matching of a word sequence within a longer one, based on edit distance."""

from collections.abc import Iterator, Sequence


def edit_distances_by_end(pattern: Sequence[str], words: Sequence[str]) -> list[int]:
    """Return the minimum word edit distance from `pattern` to a span of `words`, for each end offset from 0.

    Each column of the dynamic programming matrix is stored as two bit vectors that mark its positive and
    negative vertical deltas (Myers, 1999).
    """
    match_masks: dict[str, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distances = [len(pattern)]
    for word in words:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = (
            ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        )
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1
    return distances


def _find_best_match_end(
    pattern: Sequence[str], words: Sequence[str]
) -> tuple[int, int]:
    distances = edit_distances_by_end(pattern, words)
    end = distances.index(min(distances))
    # Substituting the last word costs the same as deleting it, so extend the match to include it.
    while end < len(words) and distances[end + 1] == distances[end]:
        end += 1
    return distances[end], end


def find_fuzzy_matches(
    pattern: Sequence[str], words: Sequence[str], max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) offsets of non-overlapping spans of `words` within `max_edits` edits of `pattern`."""
    pending = [(0, len(words))]
    while pending:
        low, high = pending.pop()
        vocabulary = set(words[low:high])
        if (
            high - low < len(pattern) - max_edits
            or sum(word not in vocabulary for word in pattern) > max_edits
        ):
            continue
        distance, end_offset = _find_best_match_end(pattern, words[low:high])
        if distance <= max_edits:
            end = low + end_offset
            start = end - _find_best_match_end(pattern[::-1], words[low:end][::-1])[1]
            yield start, end
            pending += [(low, start), (end, high)]
