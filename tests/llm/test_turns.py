"""Conversations are repaired at the least cost, as an exhaustive search finds it."""

from __future__ import annotations

import hashlib
import random
import re

from clicklens.llm import turns

SOUND = re.compile(r"(s?(ua)+)?$")
TURNS = "conv_id long, turn long, role string, text string, cost string, id string"
EMPTY = hashlib.sha256(b"").hexdigest()


def cheapest(rows):
    """Cost, initials and lines of the best repair of ``(role, text, broken, unfinished)``, by trying all edits."""
    best = (4 * len(rows), "D" * len(rows), [])

    def search(i, out, cost, edits, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(rows) and SOUND.match("".join(role[:1] or "?" for role, _ in out)):
            best = min(best, (cost, edits, [":".join(x) for x in out]), key=lambda b: b[:2])
        if inserted < 2:
            for role in ("user", "assistant"):
                search(i, [*out, (role, "")], cost + 3, edits + "I", inserted + 1)
        if i < len(rows):
            role, text, broken, unfinished = rows[i]
            search(i + 1, out, cost + 4, edits + "D", 0)
            if not broken:
                search(i + 1, [*out, (role, text)], cost + 3 * unfinished, edits + "K", 0)
                for other in ("user", "assistant"):
                    search(i + 1, [*out, (other, text)], cost + 3 + 3 * unfinished, edits + "R", 0)

    search(0, [], 0, "", 0)
    return best


def test_repairs_match_an_exhaustive_search():
    pick = random.Random(5)
    for _ in range(400):
        roles = ["user", "assistant", *pick.choice([[], ["system", "tool", ""]])]
        rows = [(pick.choice(roles), str(i), pick.random() < 0.2, pick.random() < 0.2) for i in range(pick.randint(0, 5))]
        repair = turns.Repair()
        for row in rows:
            repair.turn(*row)
        cost = repair.finish()
        found = cost, "".join(initial for initial, _ in repair.final), [":".join(line) for _, line in repair.final if line]
        assert found == cheapest(rows), rows


def test_settled_edits_leave_memory():
    pick = random.Random(1)
    for broken, unfinished, mixed in [(0.1, 0.2, 0.1), (1, 0, 0), (0.5, 1, 0.5), (0, 0, 0), (0, 0, 1)]:
        repair, held = turns.Repair(), 0
        for k in range(3000):
            due = ("user", "assistant")[k % 2]
            repair.turn(pick.choice(["user", "assistant", "system"]) if pick.random() < mixed else due, str(k),
                        pick.random() < broken, pick.random() < unfinished)
            held = max(held, *(len(repair._open(way)) for way in repair.ways if way))
        assert held < 60 and len(repair.final) > 2900


def test_faults_and_repaired_turns(spark):
    # Conversations made up for the test.
    rows = [(1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 4, "assistant", "Because."),
            (2, 1, "user", "Hello."), (2, 1, "user", "Hello."), (2, 2, "assistant", " \t"), (2, 3, "assistant", "It ends here"),
            (3, None, None, None), (None, None, "assistant", "No id."), (4, None, "user", "A."), (4, 5, "user", "B.\n")]
    frame = spark.createDataFrame([(*r, "kept", "kept") for r in rows], TURNS)
    asked = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, 9, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in turns.repair_report(frame, asked).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Why?", "assistant:Because.")),
        2: (0, 1, 1, 1, 2, 11, "KDDK", digest("user:Hello.", "assistant:It ends here")),
        3: (0, 1, 0, 0, 0, 4, "D", EMPTY), 9: (0, 0, 0, 0, 0, 0, "", EMPTY),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:No id.")),
        4: (0, 0, 0, 0, 1, 3, "KR", digest("user:A.", "assistant:B.\n"))}
    lines = turns.repaired_turns(frame).where("conv_id = 4").orderBy("turn").collect()
    assert [tuple(r) for r in lines] == [(4, 1, "K", "user", "A."), (4, 2, "R", "assistant", "B.\n")]
    assert turns.repair_report(frame.limit(0)).collect() == turns.repaired_turns(frame.limit(0)).collect() == []
