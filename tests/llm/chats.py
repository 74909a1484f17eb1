"""Synthetic test chats and a brute-force reference implementation of conversation repair."""

import math
import random
import re
from collections import defaultdict
from functools import cache

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"

EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
ROLES = {"u": "user", "a": "assistant"}


def generate_malformed_chats(count, texts, seed=0, longest=6):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "", None, "a\nb"]
    return [
        (
            conv_id,
            rng.choice([None, *range(longest + 2)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(count)]
        for _ in range(rng.randint(1, longest))
    ]


def in_order(records):
    """Group ``(turn, role, text)`` rows by conversation, sorted in the order the operators read them."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in records:
        chats[conv_id].append((turn, role or "", text or ""))
    for chat in chats.values():
        chat.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return chats


def detect_faults(chat):
    messages, faults = [row[1:] for row in chat], []
    for i, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append(
            "b"
            if not non_whitespace
            else (
                "d"
                if (role, text) in messages[:i]
                else "-" if non_whitespace[-1] in ".!?" else "t"
            )
        )
    return "".join(faults)


@cache
def _find_min_cost_repair(said, faults, initials=""):
    """Return the minimum ``(cost, audit, turns)`` over all edit sequences that produce a valid conversation.

    At most two consecutive insertions are tried, since two of any three would be redundant.
    """
    candidates = [(math.inf, "", [])]
    for inserted in (
        ("", "u", "a", "ua", "au") if re.fullmatch("s?(ua)*u?", initials) else ()
    ):
        inserted_turns = [(ROLES[initial], "") for initial in inserted]
        if not said:
            if re.fullmatch("(s?(ua)+)?", initials + inserted):
                candidates.append(
                    (
                        EDIT_COSTS["I"] * len(inserted),
                        "I" * len(inserted),
                        inserted_turns,
                    )
                )
            continue
        (role, text), choices = said[0], [("D", [])]
        if faults[0] not in "bd":
            choices += [
                ("K", [(role, text)]),
                *(("R", [(new_role, text)]) for new_role in ROLES.values()),
            ]
        for edit, retained_turns in choices:
            step_cost = (
                EDIT_COSTS["I"] * len(inserted)
                + EDIT_COSTS[edit]
                + 3 * (faults[0] == "t" and edit != "D")
            )
            next_initials = (
                initials
                + inserted
                + "".join(name[:1] or "?" for name, _ in retained_turns)
            )
            cost, audit, turns = _find_min_cost_repair(
                said[1:], faults[1:], next_initials.replace("uaua", "ua")
            )
            candidates.append(
                (
                    step_cost + cost,
                    "I" * len(inserted) + edit + audit,
                    inserted_turns + retained_turns + turns,
                )
            )
    return min(candidates)


def repair_by_brute_force(chat):
    """Return a conversation's report row (without its ID) and its repaired ``(role, text)`` turns."""
    faults = detect_faults(chat)
    turn_numbers = {turn for turn, *_ in chat if turn is not None}
    cost, audit, turns = _find_min_cost_repair(tuple(row[1:] for row in chat), faults)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in zip(chat, chat[1:])
    )
    return (gaps, *map(faults.count, "bdt"), illegal_transitions, cost, audit), turns
