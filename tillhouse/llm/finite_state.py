"""Find word pairs at edit distance 1 by composing a minimal acceptor with a one-edit transducer."""

from collections.abc import Iterator, KeysView, Sequence
from os.path import commonprefix

# Transducer state: the prefix left to copy, and the deleted letter (None before the edit, then the letter or "").
EditState = tuple[str, str | None]


class Acceptor:
    """A minimal deterministic automaton built from distinct words in ascending order (Daciuk et al., 2000).

    `arcs[state]` maps a letter to the next state and the number of words skipped by taking that arc.
    These offsets sum to a word's index in the list, so a traversal does not need to track its letters.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self._word_counts: list[int] = []
        self._register: dict[tuple, int] = {}
        # States along the previous word, which may still gain arcs. Each is a final flag followed by its arcs.
        path, previous = [[False]], ""
        for word in words:
            prefix_length = len(commonprefix([previous, word]))
            self._close(path, previous[prefix_length:])
            path += [[False] for _ in word[prefix_length:]]
            path[-1][0], previous = True, word
        self._close(path, previous)
        self.start = self._registered(tuple(path[0]))

    def _close(self, path: list[list], suffix: str) -> None:
        for letter in reversed(suffix):
            state = self._registered(tuple(path.pop()))
            path[-1].append((letter, state))

    def _registered(self, signature: tuple) -> int:
        """Get or create the unique state with this final flag and these arcs, which determine its accepted suffixes."""
        state = self._register.setdefault(signature, len(self.arcs))
        if state == len(self.arcs):
            arcs, word_count = {}, int(signature[0])
            for letter, target in signature[1:]:
                arcs[letter] = target, word_count
                word_count += self._word_counts[target]
            self.arcs.append(arcs)
            self.final.append(signature[0])
            self._word_counts.append(word_count)
        return state


def edit_arcs(
    state: EditState, input_labels: KeysView, output_labels: KeysView
) -> Iterator[tuple[str, str, EditState]]:
    """Yield the one-edit transducer's arcs over the given labels as (input label, output label, next state).

    The transducer copies all letters but one, which it deletes or replaces with a greater letter; insertions and
    the remaining substitutions are the same pairs reversed. In a run of identical letters only the last can be
    deleted, so every pair has exactly one path.
    """
    prefix, deleted = state
    for letter in input_labels & output_labels:
        if letter != deleted and prefix[:1] in (letter, ""):
            yield letter, letter, (prefix[1:], None if deleted is None else "")
    if deleted is None:
        for letter in input_labels:
            yield letter, "", (prefix, letter)
            yield from (
                (letter, replacement, (prefix, ""))
                for replacement in output_labels
                if letter < replacement
            )


def find_one_edit_pairs(acceptor: Acceptor, prefix: str = "") -> list[tuple[int, int]]:
    """Return the word index pairs accepted by acceptor ∘ transducer ∘ acceptor, copying `prefix` first.

    Composed states are built lazily. Dead states, which lead to no pair, are memoized. Because the acceptor
    is minimal, this also prunes the search for all other words with the same suffixes.
    """
    arcs, final = acceptor.arcs, acceptor.final
    pairs, dead_states = [], set()
    # Each frame holds a state with either both word indices (pre-order) or the pair count on entry (post-order).
    stack = [((acceptor.start, (prefix, None), acceptor.start), 0, 0, None)]
    while stack:
        state, input_index, output_index, n_pairs_on_entry = stack.pop()
        if n_pairs_on_entry is not None:
            if n_pairs_on_entry == len(pairs):
                dead_states.add(state)
            continue
        stack.append((state, 0, 0, len(pairs)))
        input_state, edit_state, output_state = state
        if final[input_state] and final[output_state] and edit_state[1] is not None:
            pairs.append((input_index, output_index))
        for input_label, output_label, next_edit in edit_arcs(
            edit_state, arcs[input_state].keys(), arcs[output_state].keys()
        ):
            next_input, input_offset = arcs[input_state][input_label]
            next_output, output_offset = (
                arcs[output_state][output_label] if output_label else (output_state, 0)
            )
            if (next_state := (next_input, next_edit, next_output)) not in dead_states:
                stack.append(
                    (
                        next_state,
                        input_index + input_offset,
                        output_index + output_offset,
                        None,
                    )
                )
    return pairs
