"""Pure-Python reference implementation of conversation repair, with hard-coded edit costs and no chunking."""

import re
from hashlib import sha256
from itertools import pairwise

WHITE_SPACE = " \t\n\v\f\r"
WELL_FORMED = re.compile("(s?(ua)+)?")
COULD_BECOME_SO = re.compile("s?(ua)*u?")


def find_turn_faults(turns):
    def classify_fault(index, text):
        if not text.strip(WHITE_SPACE):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if text.rstrip(WHITE_SPACE)[-1] in ".!?" else "truncated"

    return [classify_fault(index, text) for index, (_, text) in enumerate(turns)]


def _role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def find_min_cost_repair(original_turns, exhaustive=False):
    """Return the minimum-cost repair as ``(cost, audit, turns)``.

    Unless ``exhaustive`` is set, the search is pruned to the lowest-cost candidates ending in each role.
    """

    def prune(candidates):
        candidates = [
            candidate
            for candidate in candidates
            if COULD_BECOME_SO.fullmatch(_role_initials(candidate[2]))
        ]
        if exhaustive:
            return candidates
        best_by_state = {}
        for candidate in sorted(candidates):
            best_by_state.setdefault(
                (
                    _role_initials(candidate[2][-1:]),
                    len(candidate[1]) - len(candidate[1].rstrip("I")),
                ),
                candidate,
            )
        return list(best_by_state.values())

    def apply_edits(candidates, edits):
        return prune(
            [
                (cost + edit_cost, audit + edit_code, turns + added_turns)
                for cost, audit, turns in candidates
                for edit_cost, edit_code, added_turns in edits
            ]
        )

    def expand_with_insertions(candidates):
        insertions = [(2, "I", [(role, "")]) for role in ("user", "assistant")]
        with_one_insertion = apply_edits(candidates, insertions)
        return (
            candidates
            + with_one_insertion
            + apply_edits(with_one_insertion, insertions)
        )

    candidates = expand_with_insertions([(0, "", [])])
    for (role, text), fault in zip(original_turns, find_turn_faults(original_turns)):
        edits, penalty = [(3, "D", [])], int(fault == "truncated")
        if fault not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", [(role, text)]),
                *(
                    (2 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ),
            ]
        candidates = expand_with_insertions(apply_edits(candidates, edits))
    return min(
        candidate
        for candidate in candidates
        if WELL_FORMED.fullmatch(_role_initials(candidate[2]))
    )


def reference_repair_report(rows):
    """Compute the ``build_repair_report`` columns after ``conv_id`` from one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    original_turns = [row[2:] for row in rows]
    turn_numbers = {turn for has_turn, turn, _, _ in rows if has_turn}
    cost, audit, repaired_turns = find_min_cost_repair(original_turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(
            find_turn_faults(original_turns).count, ("blank", "duplicate", "truncated")
        ),
        sum(
            previous + current not in ("su", "ua", "au")
            for previous, current in pairwise(_role_initials(original_turns))
        ),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired_turns).encode()
        ).hexdigest(),
    )
